SELECT user_id, order_id, total, created, lag(order_id) OVER same_purchase AS previous_order_id,
       (epoch_us(created) - epoch_us(lag(created) OVER same_purchase)) / 1e6 AS gap_seconds
FROM ${purchases}
WHERE total > 0
WINDOW same_purchase AS (PARTITION BY user_id, total ORDER BY created, order_id)
QUALIFY gap_seconds <= 60
