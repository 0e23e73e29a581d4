WITH facts AS MATERIALIZED (
    SELECT 2 AS load, kind, folder_date, user_id, total, razones FROM ${file_events}
    UNION ALL SELECT 1, 'order', folder_date, user_id, total, NULL FROM order_history
    UNION ALL SELECT 1, 'alert', folder_date, user_id, total, razones FROM alert_history
),
uses AS (
    SELECT 'day' AS dimension, folder_date::VARCHAR AS member, NULL::BIGINT AS number, * FROM facts
    UNION ALL SELECT 'user', user_id::VARCHAR, user_id, * FROM facts
    UNION ALL SELECT 'reason', unnest(list_distinct(razones)), NULL, * FROM facts WHERE kind = 'alert'
)
SELECT dimension,
       CASE WHEN member IS NULL THEN 0
            ELSE row_number() OVER (PARTITION BY dimension, member IS NULL ORDER BY min(load), number, member)
       END AS member_key,
       member, min(load) AS first_load,
       count(*) FILTER (kind = 'order') AS order_facts, count(*) FILTER (kind = 'alert') AS alert_facts,
       coalesce(sum(total) FILTER (kind = 'order'), 0)::DECIMAL(28, 2) AS order_amount
FROM uses
GROUP BY dimension, member, number
