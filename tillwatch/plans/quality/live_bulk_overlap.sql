WITH events AS (
    SELECT kind, folder_date,
           count(*) FILTER (prefix = kind || 's') AS live,
           count(*) FILTER (prefix = kind || 's-bulk') AS bulk
    FROM ${file_events}
    WHERE order_id IS NOT NULL
    GROUP BY kind, folder_date, order_id, user_id, total, event_time
)
SELECT kind, folder_date, sum(live)::BIGINT AS live_rows, sum(bulk)::BIGINT AS bulk_rows,
       count(*) FILTER (live > 0 AND bulk > 0) AS shared_events,
       sum(least(live, bulk))::BIGINT AS doubled_rows
FROM events
GROUP BY kind, folder_date
