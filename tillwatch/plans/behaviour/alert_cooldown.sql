WITH RECURSIVE alerts AS MATERIALIZED (
    SELECT user_id, detected FROM ${alert_rows} WHERE user_id IS NOT NULL AND detected IS NOT NULL
),
notifications (user_id, notified_at) AS (
    SELECT user_id, min(detected) FROM alerts GROUP BY user_id
    UNION ALL
    SELECT user_id, min(detected)
    FROM notifications JOIN alerts USING (user_id)
    WHERE detected >= notified_at + INTERVAL 1 HOUR
    GROUP BY user_id
)
SELECT user_id, notified_at, count(*) AS alert_rows, max(detected) AS last_detected
FROM notifications JOIN alerts USING (user_id)
WHERE detected >= notified_at AND detected < notified_at + INTERVAL 1 HOUR
GROUP BY user_id, notified_at
