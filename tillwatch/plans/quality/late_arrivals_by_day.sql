WITH lags AS (
    SELECT *, created::DATE AS created_date,
           date_diff('second', date_trunc('second', created), date_trunc('second', stored_at)) AS lag
    FROM ${order_rows}
    WHERE created IS NOT NULL AND stored_at IS NOT NULL
)
SELECT created_date, count(*) AS row_count,
       count(*) FILTER (lag < 0) AS early_rows,
       count(*) FILTER (lag >= 300) AS late_rows,
       count(*) FILTER (stored_at::DATE > created_date) AS after_midnight_rows,
       count(*) FILTER (folder_date <> created_date) AS misfiled_rows,
       list(lag ORDER BY lag)[(count(*) * 50 + 99) // 100] AS median_lag,
       list(lag ORDER BY lag)[(count(*) * 99 + 99) // 100] AS p99_lag,
       max(lag) AS max_lag
FROM lags
GROUP BY created_date
