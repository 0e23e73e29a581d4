WITH events AS (
    SELECT *, (floor(epoch(event_time)) - floor(epoch(stored_at)))::BIGINT AS lead
    FROM (
        SELECT 'order' AS kind, order_id, folder_date, stored_at, created AS event_time
        FROM ${order_rows}
        UNION ALL SELECT 'alert', order_id, folder_date, stored_at, detected FROM ${alert_rows}
    )
)
SELECT * EXCLUDE (lead), 'ahead' AS fault,
       event_time - to_hours((lead + 1800) // 3600) AS likely_time
FROM events WHERE lead >= 1800
UNION ALL
SELECT * EXCLUDE (lead), 'reset', stored_at FROM events WHERE lead < -365 * 86400
