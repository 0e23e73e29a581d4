-- Each user's distinct orders "n" and the alerted ones "k".
SELECT user_id, count(DISTINCT order_id) AS n, count(DISTINCT order_id) FILTER (${is_alerted}) AS k
FROM order_history AS o
WHERE user_id IS NOT NULL
GROUP BY user_id
