SELECT DISTINCT order_id, detected, user_id, total, razones
FROM ${alert_rows}
WHERE order_id IS NOT NULL AND detected IS NOT NULL
