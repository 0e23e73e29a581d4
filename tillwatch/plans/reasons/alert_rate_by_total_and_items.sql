WITH banded AS (
    SELECT CASE WHEN total IS NULL THEN 'unknown' WHEN total <= 100 THEN 'to_100'
                WHEN total <= 300 THEN 'to_300' WHEN total <= 500 THEN 'to_500'
                ELSE 'over_500' END AS by_total,
           CASE WHEN item_count IS NULL THEN 'unknown' WHEN item_count <= 3 THEN 'to_3'
                WHEN item_count <= 7 THEN '4_to_7' ELSE 'from_8' END AS by_items,
           total, ${is_alerted} AS alerted
    FROM order_history AS o
)
SELECT coalesce(by_total, 'all') AS total_band, coalesce(by_items, 'all') AS item_band,
       count(*) AS order_rows, count(*) FILTER (alerted) AS alerted_rows,
       alerted_rows / order_rows AS alert_share,
       coalesce(sum(total) FILTER (alerted), 0)::DECIMAL(28, 2) AS alerted_total
FROM banded
GROUP BY CUBE (by_total, by_items)
HAVING order_rows > 0
