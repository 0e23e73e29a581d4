SELECT o.order_id, created, detected, (epoch_us(detected) - epoch_us(created)) / 1e6 AS delay_seconds
FROM (SELECT DISTINCT order_id, created FROM ${order_rows}) AS o
LEFT JOIN (SELECT DISTINCT order_id, detected FROM ${alert_rows}) AS a
    ON a.order_id = o.order_id AND detected >= created AND detected < created + INTERVAL 10 MINUTE
WHERE o.order_id IS NOT NULL AND created IS NOT NULL
