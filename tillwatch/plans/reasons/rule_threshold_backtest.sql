WITH sizes AS (
    SELECT max(total) AS total, max(item_count) AS item_count, ${is_alerted} AS alerted
    FROM order_history AS o
    WHERE order_id IS NOT NULL
    GROUP BY order_id
),
limits AS (
    FROM unnest([300, 500, 750, 1000]) AS a (amount_limit), unnest([4, 8, 12, 20]) AS i (item_limit)
)
SELECT amount_limit, item_limit,
       count(alerted) AS flagged, count(*) FILTER (alerted) AS hits,
       (SELECT count(*) FROM sizes WHERE alerted) - hits AS missed,
       hits / nullif(flagged, 0) AS hit_share,
       hits / (SELECT nullif(count(*), 0) FROM sizes WHERE alerted) AS recall
FROM limits LEFT JOIN sizes ON total > amount_limit OR item_count >= item_limit
GROUP BY amount_limit, item_limit
