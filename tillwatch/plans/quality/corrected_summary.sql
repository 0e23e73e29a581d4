SELECT (SELECT count(*) FROM order_history) AS order_rows,
       count(*) AS order_count,
       count(*) FILTER (alerted) AS alerted_orders,
       (SELECT count(DISTINCT order_id) FROM alert_history) - alerted_orders AS orphan_alert_ids,
       coalesce(100e0 * (SELECT count(DISTINCT [order_id]) FROM alert_history)
                / (SELECT nullif(count(*), 0) FROM order_history), 0) AS raw_percentage,
       coalesce(100e0 * alerted_orders / nullif(order_count, 0), 0) AS percentage,
       coalesce(avg(total), 0)::DOUBLE AS average_total,
       coalesce(avg(item_count), 0) AS average_item_count
FROM (SELECT *, ${is_alerted} AS alerted FROM ${latest_versions} AS o)
