WITH placed AS (
    SELECT date_trunc('week', min(folder_date))::DATE AS week_start,
           CASE WHEN max(total) > 500 AND max(item_count) >= 8 THEN 'both'
                WHEN max(total) > 500 THEN 'amount'
                WHEN max(item_count) >= 8 THEN 'items'
                ELSE 'neither' END AS segment,
           ${is_alerted} AS alerted
    FROM order_history AS o
    WHERE order_id IS NOT NULL
    GROUP BY order_id
),
segments AS (
    SELECT week_start, segment, count(*) AS orders, count(*) FILTER (alerted) AS hits,
           count(*) / sum(count(*)) OVER (PARTITION BY week_start) AS share, avg(alerted::INT) AS rate
    FROM placed
    GROUP BY week_start, segment
),
earlier AS (SELECT * REPLACE (week_start + 7 AS week_start) FROM segments)
SELECT week_start, segment,
       coalesce(s.orders, 0) AS order_count, coalesce(s.hits, 0) AS alerted_orders,
       coalesce(e.orders, 0) AS previous_orders, coalesce(e.hits, 0) AS previous_alerted,
       50 * (coalesce(s.share, 0) - coalesce(e.share, 0))
          * (coalesce(s.rate, e.rate) + coalesce(e.rate, s.rate)) AS mix_points,
       50 * coalesce(s.rate - e.rate, 0) * (coalesce(s.share, 0) + coalesce(e.share, 0)) AS rate_points
FROM segments AS s FULL JOIN earlier AS e USING (week_start, segment)
WHERE week_start IN (SELECT week_start FROM segments INTERSECT SELECT week_start FROM earlier)
