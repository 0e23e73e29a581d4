SELECT order_id, user_id, total, item_count, created, gathered.* EXCLUDE (order_id)
FROM ${latest_versions}
JOIN (
    SELECT order_id, count(*) AS alert_rows,
           min(detected) AS first_detected, max(detected) AS last_detected,
           list_sort(list_distinct(flatten(list(razones)))) AS razones
    FROM ${alert_rows}
    GROUP BY order_id
) AS gathered USING (order_id)
