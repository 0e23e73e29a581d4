-- The distinct reasons of each order id.
SELECT DISTINCT *
FROM (SELECT order_id, unnest(razones) AS razon FROM alert_history)
WHERE order_id IS NOT NULL AND razon IS NOT NULL
