SELECT o.user_id, order_id, total, created, detected AS alert_detected, alert_order_id,
       (epoch_us(created) - epoch_us(detected)) / 1e6 AS seconds_after
FROM ${purchases} AS o
ASOF JOIN (
    SELECT user_id, detected, max(order_id) AS alert_order_id FROM ${alert_rows} GROUP BY ALL
) AS a ON o.user_id = a.user_id AND created > detected
WHERE seconds_after <= 24 * 3600
