-- Hidden files count here, so every file gets a name that is not hidden.
WITH order_files AS (SELECT * REPLACE (file_path || '/shown' AS file_path) FROM main.order_files),
alert_files AS (SELECT * REPLACE (file_path || '/shown' AS file_path) FROM main.alert_files),
events AS MATERIALIZED (
    SELECT kind || '_files' AS source, folder_date, order_id, user_id, total, file_path FROM ${file_events}
    UNION ALL SELECT 'order_history', folder_date, order_id, user_id, total, NULL FROM order_history
    UNION ALL SELECT 'alert_history', folder_date, order_id, user_id, total, NULL FROM alert_history
),
judged AS (
    SELECT *,
           coalesce(user_id IN (86, 412, 3958),
                    order_id IN (SELECT order_id FROM events WHERE user_id IN (86, 412, 3958)),
                    false) AS erased
    FROM events
)
SELECT source, folder_date, count(*) FILTER (erased) AS erased_rows,
       count(*) FILTER (erased AND user_id IS NULL) AS erased_by_order,
       count(*) FILTER (NOT erased) AS kept_rows,
       coalesce(sum(total) FILTER (NOT erased), 0)::DECIMAL(28, 2) AS kept_total,
       count(DISTINCT file_path) FILTER (erased) AS changed_files
FROM judged
GROUP BY source, folder_date
