WITH spending AS (
    SELECT user_id, count(*) AS order_count, sum(total) AS spend, max(total) AS max_total
    FROM (
        SELECT user_id, max(total) AS total FROM order_history
        WHERE order_id IS NOT NULL GROUP BY user_id, order_id
    )
    GROUP BY user_id
),
activity AS (
    SELECT user_id, min(folder_date) AS first_date, max(folder_date) AS last_date,
           count(DISTINCT folder_date) AS active_days
    FROM order_history
    GROUP BY user_id
),
alerting AS (
    SELECT user_id, count(*) AS alert_rows, count(DISTINCT order_id) AS alerted_orders
    FROM alert_history
    GROUP BY user_id
),
reasons AS (
    SELECT user_id, top_reason
    FROM (SELECT user_id, unnest(razones) AS top_reason FROM alert_history)
    WHERE top_reason IS NOT NULL
    GROUP BY user_id, top_reason
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, top_reason) = 1
)
SELECT user_id, coalesce(order_count, 0) AS order_count, coalesce(spend, 0)::DECIMAL(28, 2) AS spend,
       max_total, first_date, last_date, coalesce(active_days, 0) AS active_days,
       coalesce(alert_rows, 0) AS alert_rows, coalesce(alerted_orders, 0) AS alerted_orders, top_reason
FROM activity
FULL JOIN alerting USING (user_id)
LEFT JOIN spending USING (user_id)
LEFT JOIN reasons USING (user_id)
WHERE user_id IS NOT NULL
