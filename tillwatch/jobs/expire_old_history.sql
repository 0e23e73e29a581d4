WITH events AS (
    SELECT 'order' AS kind, folder_date, order_id, total, item_count FROM order_history
    UNION ALL SELECT 'alert', folder_date, order_id, total, NULL FROM alert_history
),
aged AS (SELECT *, folder_date > max(folder_date) OVER () - 30 AS recent FROM events)
SELECT kind, folder_date,
       CASE WHEN recent OR order_id IN (SELECT order_id FROM aged WHERE recent) THEN 'live'
            WHEN kind = 'alert' OR order_id IN (SELECT order_id FROM alert_history) THEN 'archived'
            ELSE 'expired' END AS tier,
       count(*) AS row_count, count(total) AS total_rows, count(item_count) AS item_rows,
       coalesce(sum(total), 0)::DECIMAL(28, 2) AS total_sum,
       coalesce(sum(item_count), 0)::BIGINT AS item_sum
FROM aged
GROUP BY kind, folder_date, tier
