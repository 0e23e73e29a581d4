SELECT user_id, min(folder_date) AS first_date, max(folder_date) AS last_date,
       count(DISTINCT folder_date)::INTEGER AS day_count,
       count(*) AS alert_rows, count(DISTINCT order_id) AS alerted_orders
FROM (
    SELECT *, folder_date - dense_rank() OVER (PARTITION BY user_id ORDER BY folder_date)::INTEGER AS streak
    FROM alert_history
    WHERE user_id IS NOT NULL
)
GROUP BY user_id, streak
HAVING day_count >= 2
