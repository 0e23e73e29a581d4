WITH events AS (
    SELECT 'order' AS kind, 'CREATED' AS usual_type, *, item_count >= 1 AS has_detail
    FROM ${order_rows}
    UNION ALL BY NAME
    SELECT 'alert' AS kind, 'ALERT' AS usual_type, *, list_count(razones) > 0 AS has_detail
    FROM ${alert_rows}
)
SELECT kind, folder_date, count(*) AS row_count,
       count(*) FILTER (
           order_id IS NULL AND user_id IS NULL AND event_type IS NULL AND stored_at IS NULL
           AND total IS NULL AND item_count IS NULL AND razones IS NULL
           AND created_at IS NULL AND detected_at IS NULL
       ) AS all_null_rows,
       count(*) - count(DISTINCT events) AS surplus_copies,
       count(*) - count(order_id) AS null_order_id,
       count(*) - count(user_id) AS null_user_id,
       count(*) FILTER ((total > 0) IS NOT TRUE) AS bad_total,
       count(*) - count(coalesce(created, detected)) AS bad_time,
       count(*) FILTER (has_detail IS NOT TRUE) AS bad_detail,
       count(*) FILTER (event_type IS DISTINCT FROM usual_type) AS other_event_type
FROM events
GROUP BY kind, folder_date
