SELECT date_trunc('hour', created) AS hour_start,
       count(*) FILTER (overdue) AS overdue_rows, count(*) FILTER (NOT overdue) AS order_rows,
       coalesce(sum(total) FILTER (NOT overdue), 0)::DECIMAL(28, 2) AS total_sum,
       coalesce(sum(item_count) FILTER (NOT overdue), 0)::BIGINT AS item_sum,
       max(total) FILTER (NOT overdue) AS max_total
FROM (SELECT *, (stored_at > created + INTERVAL 24 HOUR) IS TRUE AS overdue FROM ${order_rows})
WHERE created IS NOT NULL
GROUP BY hour_start
