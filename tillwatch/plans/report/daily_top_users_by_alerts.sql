WITH ranked AS (
    SELECT folder_date, user_id, count(*) AS alert_count,
           row_number() OVER (PARTITION BY folder_date ORDER BY count(*) DESC, user_id NULLS FIRST) AS place
    FROM alert_history
    GROUP BY folder_date, user_id
)
SELECT today.folder_date, today.place::INTEGER AS position, today.user_id, today.alert_count,
       yesterday.place AS previous_position
FROM ranked AS today
LEFT JOIN ranked AS yesterday
    ON yesterday.folder_date = today.folder_date - 1
    AND yesterday.user_id IS NOT DISTINCT FROM today.user_id
WHERE today.place <= 10
