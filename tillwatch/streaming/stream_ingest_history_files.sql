SELECT kind, folder_date, count(*) AS row_count, count(DISTINCT order_id) AS order_count,
       coalesce(sum(total), 0)::DECIMAL(28, 2) AS total_sum,
       count(event_time) AS timed_rows, max(event_time) AS last_event_time
FROM ${file_events}
GROUP BY kind, folder_date
