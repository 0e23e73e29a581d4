-- One row per user and order id that has a time.
SELECT user_id, order_id, max(total) AS total, min(created) AS created
FROM ${order_rows}
WHERE user_id IS NOT NULL AND order_id IS NOT NULL
GROUP BY user_id, order_id
HAVING min(created) IS NOT NULL
