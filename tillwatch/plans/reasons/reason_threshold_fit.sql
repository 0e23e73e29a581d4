WITH examples AS (
    SELECT order_id, max(total) AS total, max(item_count)::DECIMAL(18, 2) AS item_count
    FROM order_history AS o
    WHERE ${is_alerted}
    GROUP BY order_id
    HAVING max(total) IS NOT NULL AND max(item_count) IS NOT NULL
),
carried AS (SELECT order_id, razon, 1 AS carries FROM ${order_reasons} JOIN examples USING (order_id)),
common AS (
    SELECT razon, count(*) AS carriers, (SELECT count(*) FROM examples) - count(*) AS rest
    FROM carried
    GROUP BY razon
    HAVING count(*) * 20 >= (SELECT count(*) FROM examples)
),
candidates AS (
    SELECT razon, feature, threshold, carriers, rest,
           count(carries) OVER at_or_above AS hits,
           count(*) OVER at_or_above - count(carries) OVER at_or_above AS false_hits
    FROM (FROM common, (UNPIVOT examples ON total, item_count INTO NAME feature VALUE threshold))
    LEFT JOIN carried USING (order_id, razon)
    WINDOW at_or_above AS (PARTITION BY razon, feature ORDER BY threshold DESC)
)
SELECT razon, feature, threshold,
       hits / carriers - coalesce(false_hits / nullif(rest, 0), 0) AS separation,
       carriers, hits, false_hits
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY razon, feature ORDER BY hits * greatest(rest, 1) - false_hits * carriers DESC, threshold
) = 1
