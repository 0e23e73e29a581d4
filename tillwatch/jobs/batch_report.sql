WITH events AS (SELECT 1 AS part, * FROM ${file_events} UNION ALL BY NAME SELECT 1 AS part)
SELECT * EXCLUDE (part) FROM ${headline_figures}
