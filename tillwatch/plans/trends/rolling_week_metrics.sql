WITH events AS (
    SELECT true AS is_order, folder_date AS day, user_id, total FROM order_history
    UNION ALL SELECT false, folder_date, user_id, NULL FROM alert_history
)
SELECT folder_date,
       count(*) FILTER (is_order) AS order_rows, count(*) FILTER (NOT is_order) AS alert_rows,
       coalesce(sum(total), 0)::DECIMAL(28, 2) AS total_sum,
       count(DISTINCT user_id) FILTER (is_order) AS active_users,
       count(DISTINCT user_id) FILTER (NOT is_order) AS alerted_users
FROM (SELECT DISTINCT day AS folder_date FROM events)
JOIN events ON day BETWEEN folder_date - 6 AND folder_date
GROUP BY folder_date
