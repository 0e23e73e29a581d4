-- Every pair of linked users, in both directions.
WITH baskets AS (
    SELECT DISTINCT user_id, total, item_count, date_trunc('minute', created) AS minute
    FROM ${order_rows}
    WHERE total > 0
)
SELECT DISTINCT a.user_id, b.user_id AS other
FROM baskets AS a JOIN baskets AS b USING (total, item_count, minute)
WHERE a.user_id <> b.user_id
