SELECT order_id, user_id, total, item_count, created, stored_at,
       CASE WHEN was_stored THEN 'kept'
            WHEN bool_or(was_stored) OVER (PARTITION BY order_id) THEN 'updated'
            ELSE 'inserted' END AS change
FROM (
    SELECT *, true AS was_stored FROM ${order_rows}
    UNION ALL BY NAME
    SELECT *, event_time AS created, false AS was_stored FROM ${file_events} WHERE kind = 'order'
)
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY stored_at DESC NULLS LAST, total DESC NULLS LAST, item_count DESC NULLS LAST,
             user_id DESC NULLS LAST, created DESC NULLS LAST, was_stored DESC
) = 1
