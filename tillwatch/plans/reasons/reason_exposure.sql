SELECT razon, count(*) AS order_count, sum(order_amount)::DECIMAL(28, 2) AS amount,
       count(*) FILTER (is_sole) AS sole_orders,
       coalesce(sum(order_amount) FILTER (is_sole), 0)::DECIMAL(28, 2) AS sole_amount
FROM (SELECT *, count(*) OVER (PARTITION BY order_id) = 1 AS is_sole FROM ${order_reasons})
JOIN (
    SELECT order_id, coalesce(max(total), 0) AS order_amount FROM alert_history GROUP BY order_id
) USING (order_id)
GROUP BY razon
