WITH events AS (SELECT folder_date AS part, * FROM ${file_events})
SELECT part AS folder_date,
       (SELECT CASE WHEN max(modified_at) < '2026-03-23' THEN 1
                    WHEN max(modified_at) < '2026-03-30' THEN 2 ELSE 3 END
        FROM events WHERE events.part IS NOT DISTINCT FROM figures.part) AS last_run,
       * EXCLUDE (part)
FROM ${headline_figures} AS figures
