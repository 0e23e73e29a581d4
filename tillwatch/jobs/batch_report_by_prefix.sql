WITH runs (part, top_n) AS (VALUES ('live', 25), ('bulk', 10)),
events AS (
    SELECT CASE prefix WHEN kind || 's' THEN 'live' WHEN kind || 's-bulk' THEN 'bulk' END AS part, *
    FROM ${file_events}
    UNION ALL BY NAME SELECT part FROM runs
),
users AS (
    SELECT part, count(DISTINCT [user_id]) FILTER (kind = 'alert') AS user_count FROM events GROUP BY part
)
SELECT part AS run, top_n, least(top_n, user_count) AS top_user_rows, figures.* EXCLUDE (part)
FROM runs JOIN users USING (part) JOIN ${headline_figures} AS figures USING (part)
