WITH hours AS (
    SELECT date_trunc('hour', created) AS hour_start, count(*) AS order_count,
           count(*) FILTER (${is_alerted}) AS alerted_orders
    FROM (SELECT order_id, min(created) AS created FROM ${order_rows} GROUP BY order_id) AS o
    WHERE order_id IS NOT NULL AND created IS NOT NULL
    GROUP BY hour_start
),
baselines AS (
    SELECT *, coalesce(sum(order_count) OVER week_before, 0)::BIGINT AS baseline_orders,
           coalesce(sum(alerted_orders) OVER week_before, 0)::BIGINT AS baseline_alerted
    FROM hours
    WINDOW week_before AS (
        ORDER BY hour_start RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
    )
)
SELECT *, alerted_orders >= 5 AND baseline_orders >= 100
          AND alerted_orders * baseline_orders > 3 * baseline_alerted * order_count AS is_spike
FROM baselines
