WITH pauses AS (
    SELECT *, created > lag(created) OVER (PARTITION BY user_id ORDER BY created) + INTERVAL 30 MINUTE
                  AS after_pause
    FROM ${order_rows}
    WHERE user_id IS NOT NULL AND created IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY created) AS number
    FROM pauses
)
SELECT user_id, min(created) AS session_start, max(created) AS session_end, count(*) AS order_rows,
       coalesce(sum(total), 0)::DECIMAL(28, 2) AS total_sum, max(total) AS max_total
FROM numbered
GROUP BY user_id, number
