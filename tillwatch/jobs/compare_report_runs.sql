WITH file_events AS MATERIALIZED ${file_events},
events AS (
    SELECT 'old' AS part, * FROM file_events WHERE modified_at < '2026-03-30'
    UNION ALL BY NAME SELECT 'new' AS part, * FROM file_events
    UNION ALL BY NAME SELECT unnest(['old', 'new']) AS part
),
figures AS (
    SELECT part, COLUMNS(* EXCLUDE (part))::VARCHAR::DECIMAL(28, 2) FROM ${headline_figures}
),
listed AS (
    SELECT part, 'batch-report-csv' AS report, item, NULL::BIGINT AS position, value
    FROM figures UNPIVOT (value FOR item IN (COLUMNS(* EXCLUDE (part))))
    UNION ALL
    SELECT part, 'top-users-by-alerts', user_id::VARCHAR,
           row_number() OVER (PARTITION BY part ORDER BY count(*) DESC, user_id NULLS FIRST) AS place,
           count(*)
    FROM events WHERE kind = 'alert' GROUP BY part, user_id QUALIFY place <= 10
    UNION ALL
    SELECT part, 'highest-order-totals', order_id::VARCHAR,
           row_number() OVER (
               PARTITION BY part ORDER BY total DESC NULLS LAST, order_id NULLS FIRST
           ) AS place,
           total
    FROM events WHERE kind = 'order' QUALIFY place <= 10
    UNION ALL
    SELECT part, 'alert-reason-frequency', regexp_replace(reason, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
           row_number() OVER (PARTITION BY part ORDER BY count(*) DESC, reason), count(*)
    FROM (SELECT part, unnest(razones) AS reason FROM events WHERE kind = 'alert')
    WHERE reason IS NOT NULL GROUP BY part, reason
),
items AS (
    SELECT part, report, item, min(position) AS position,
           CASE report WHEN 'highest-order-totals' THEN max(value) ELSE sum(value)
           END::DECIMAL(28, 2) AS value
    FROM listed
    GROUP BY part, report, item
)
SELECT coalesce(o.report, n.report) AS report, coalesce(o.item, n.item) AS item,
       o.position AS old_position, n.position AS new_position,
       o.value AS old_value, n.value AS new_value, (n.value - o.value)::DECIMAL(28, 2) AS difference,
       CASE WHEN o.part IS NULL THEN 'entered'
            WHEN n.part IS NULL THEN 'left'
            WHEN o.position IS DISTINCT FROM n.position OR o.value IS DISTINCT FROM n.value THEN 'changed'
            ELSE 'same' END AS change
FROM (FROM items WHERE part = 'old') AS o
FULL JOIN (FROM items WHERE part = 'new') AS n
    ON o.report = n.report AND o.item IS NOT DISTINCT FROM n.item
