WITH lags AS (
    SELECT created, floor(epoch(created) / 600) AS period,
           (floor(epoch(stored_at)) - floor(epoch(created)))::BIGINT AS lag
    FROM ${order_rows}
    WHERE lag BETWEEN 0 AND 365 * 86400
),
periods AS (
    SELECT period, count(*) FILTER (lag >= 300) * 2 > count(*) AS stalled FROM lags GROUP BY period
),
runs AS (
    SELECT *, count(*) FILTER (NOT stalled) OVER (ORDER BY period) AS run FROM periods
)
SELECT min(created) FILTER (lag >= 300) AS first_created,
       max(created) FILTER (lag >= 300) AS last_created,
       count(*) AS order_rows, count(*) FILTER (lag >= 300) AS late_rows, max(lag) AS max_lag
FROM lags JOIN runs USING (period)
WHERE stalled
GROUP BY run
HAVING late_rows >= 10
