WITH delays AS (
    SELECT min(created)::DATE AS created_date,
           (epoch_us(min(detected)) - epoch_us(min(created))) / 1e6 AS delay
    FROM (SELECT * FROM ${order_rows} UNION ALL BY NAME SELECT * FROM ${alert_rows})
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
SELECT created_date, count(*) AS order_count,
       count(*) FILTER (delay < 0) AS negative_delays,
       count(*) FILTER (delay >= 600) AS slow_orders,
       avg(delay) AS mean_delay,
       list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS median_delay,
       list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_delay,
       max(delay) AS max_delay
FROM delays
WHERE delay IS NOT NULL
GROUP BY created_date
