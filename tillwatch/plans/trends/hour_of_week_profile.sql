SELECT weekday, hour, count(alerted) AS order_rows, count(*) FILTER (alerted) AS alerted_rows,
       alerted_rows / nullif(order_rows, 0) AS alert_share,
       coalesce(sum(total), 0)::DECIMAL(28, 2) AS total_sum
FROM (SELECT (n // 24 + 1)::INTEGER AS weekday, (n % 24)::INTEGER AS hour FROM range(168) AS slots (n))
LEFT JOIN (SELECT *, ${is_alerted} AS alerted FROM ${order_rows} AS o)
    ON isodow(created) = weekday AND hour(created) = hour
GROUP BY weekday, hour
