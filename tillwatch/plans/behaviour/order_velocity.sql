SELECT user_id, order_id, created, total,
       count(*) OVER (timeline RANGE BETWEEN 600000000 PRECEDING AND 1 PRECEDING) AS orders_10m,
       count(*) OVER (timeline RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING) AS orders_24h,
       coalesce(sum(total) OVER (timeline RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING), 0)
           ::DECIMAL(28, 2) AS amount_24h,
       (micros - max(micros) OVER (timeline RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) / 1e6
           AS seconds_since_previous
FROM (SELECT *, epoch_us(created) AS micros FROM ${purchases})
WINDOW timeline AS (PARTITION BY user_id ORDER BY micros)
