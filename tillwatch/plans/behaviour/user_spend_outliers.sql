WITH totals AS (
    SELECT user_id, order_id, max(total) AS total
    FROM order_history
    WHERE user_id IS NOT NULL AND order_id IS NOT NULL AND total IS NOT NULL
    GROUP BY user_id, order_id
),
medians AS (
    SELECT user_id, list(total ORDER BY total)[(count(*) + 1) // 2] AS median_total
    FROM totals
    GROUP BY user_id
    HAVING count(*) >= 10
),
norms AS (
    SELECT user_id, median_total,
           list_sort(list(abs(total::DECIMAL(28, 2) - median_total)))[(count(*) + 1) // 2] AS deviation
    FROM totals JOIN medians USING (user_id)
    GROUP BY user_id, median_total
)
SELECT user_id, order_id, total, median_total, deviation::DECIMAL(18, 2) AS median_deviation,
       ${is_alerted} AS alerted
FROM totals AS o JOIN norms USING (user_id)
WHERE deviation > 0 AND total > median_total + 10 * deviation
