SELECT ['day', 'month', 'year', 'all'][1 + grouping(year) + grouping(month) + grouping(day)] AS level,
       year::INTEGER AS year, month::INTEGER AS month, day::INTEGER AS day,
       count(*) FILTER (is_order) AS order_rows, count(*) FILTER (NOT is_order) AS alert_rows,
       count(DISTINCT order_id) AS order_count, count(DISTINCT user_id) AS user_count,
       coalesce(sum(total), 0)::DECIMAL(28, 2) AS total_sum
FROM (
    SELECT *, year(folder_date) AS year, month(folder_date) AS month, day(folder_date) AS day
    FROM (
        SELECT true AS is_order, folder_date, order_id, user_id, total FROM order_history
        UNION ALL BY NAME SELECT false AS is_order, folder_date FROM alert_history
    )
)
GROUP BY ROLLUP (year, month, day)
