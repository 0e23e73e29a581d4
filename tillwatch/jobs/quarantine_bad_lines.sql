WITH events AS (
    SELECT *, CASE kind WHEN 'order' THEN item_count IS NULL ELSE razones IS NULL END AS no_detail
    FROM ${file_events}
)
SELECT kind, file_path, line_no, line AS raw_line,
       CASE WHEN bool_or(event_type IS NULL AND stored_at IS NULL AND order_id IS NULL
                         AND user_id IS NULL AND total IS NULL AND no_detail AND event_time IS NULL)
            THEN ['unreadable']
            ELSE list_where(
                ['eventType', 'storedAt', 'orderId', 'userId', 'total']
                    || CASE kind WHEN 'order' THEN ['itemCount', 'createdAt']
                                 ELSE ['razones', 'detectedAt'] END,
                [bool_or(event_type IS NULL), bool_or(stored_at IS NULL), bool_or(order_id IS NULL),
                 bool_or(user_id IS NULL), bool_or(total IS NULL), bool_or(no_detail),
                 bool_or(event_time IS NULL)]
            )
       END AS problems
FROM events
GROUP BY kind, file_path, line_no, line
HAVING problems <> []
