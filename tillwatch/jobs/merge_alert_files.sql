SELECT order_id, user_id, total, razones, detected, origin, min(stored_at) AS stored_at
FROM (
    SELECT *, 'history' AS origin FROM ${alert_rows}
    UNION ALL BY NAME
    SELECT *, event_time AS detected, 'files' AS origin FROM ${file_events} WHERE kind = 'alert'
)
WHERE NOT (order_id IS NULL AND user_id IS NULL AND total IS NULL AND razones IS NULL AND detected IS NULL)
GROUP BY order_id, user_id, total, razones, detected, origin
QUALIFY row_number() OVER (
    PARTITION BY order_id, user_id, total, razones, detected ORDER BY origin = 'files'
) = 1
