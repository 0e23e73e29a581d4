-- The five figures for each "part" of a table "events" that holds both kinds. A row without a kind
-- counts nothing, and only makes its part appear.
WITH unrounded AS (
    SELECT part,
           count(*) FILTER (kind = 'order') AS orders,
           count(*) FILTER (kind = 'alert') AS alerts,
           count(DISTINCT [order_id]) FILTER (kind = 'alert')::DOUBLE / nullif(orders, 0) * 100 AS share,
           sum((total::DECIMAL(38, 2) * 1000000)::HUGEINT) FILTER (kind = 'order') AS millionths,
           count(total) FILTER (kind = 'order') AS totals,
           sign(millionths) * ((2 * abs(millionths) + totals) // nullif(2 * totals, 0)) / 1e6 AS mean_total,
           sum(item_count) FILTER (kind = 'order')::DOUBLE
               / nullif(count(item_count) FILTER (kind = 'order'), 0) AS mean_items
    FROM events
    GROUP BY part
)
SELECT part, orders AS totalOrders, alerts AS totalAlerts,
       round(coalesce(share, 0)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS percentageOrdersWithAlerts,
       round(coalesce(mean_total, 0)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS averageOrderTotal,
       round(coalesce(mean_items, 0)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS averageItemCount
FROM unrounded
