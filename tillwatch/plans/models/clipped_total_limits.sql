WITH RECURSIVE totals AS MATERIALIZED (
    SELECT least(item_count, 8) AS item_group, total::DOUBLE AS total
    FROM order_history
    WHERE total > 0 AND item_count >= 1
),
steps (item_group, removals, low, high, kept_rows, mean_total, deviation) AS (
    SELECT item_group, 0, min(total), max(total), count(*), avg(total), stddev_pop(total)
    FROM totals
    GROUP BY item_group
    UNION ALL
    SELECT item_group, removals + 1, min(total), max(total), count(*), avg(total), stddev_pop(total)
    FROM steps JOIN totals USING (item_group)
    WHERE total BETWEEN low AND high AND abs(total - mean_total) <= 3 * deviation + 1e-9
    GROUP BY item_group, removals, kept_rows
    HAVING count(*) < kept_rows
)
SELECT item_group, max(kept_rows) OVER same_group AS row_count, kept_rows, removals AS rounds,
       mean_total, deviation, mean_total + 3 * deviation AS upper_limit
FROM steps
WINDOW same_group AS (PARTITION BY item_group)
QUALIFY removals = max(removals) OVER same_group
