-- Whether any alert names the order id of the row "o".
EXISTS (SELECT 1 FROM alert_history AS named WHERE named.order_id = o.order_id)
