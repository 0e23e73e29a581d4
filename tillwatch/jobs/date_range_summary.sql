WITH events AS (
    SELECT 1 AS part, * FROM ${file_events} WHERE folder_date BETWEEN '2026-03-27' AND '2026-04-02'
    UNION ALL BY NAME SELECT 1 AS part
)
SELECT * EXCLUDE (part) FROM ${headline_figures}
