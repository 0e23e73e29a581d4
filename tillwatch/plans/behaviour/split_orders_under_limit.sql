SELECT user_id, created::DATE AS created_date, count(*) AS order_count,
       sum(total)::DECIMAL(28, 2) AS amount, min(created) AS first_created, max(created) AS last_created,
       count(*) FILTER (${is_alerted}) AS alerted_orders
FROM ${purchases} AS o
WHERE total BETWEEN 400 AND 500
GROUP BY user_id, created_date
HAVING order_count >= 2
