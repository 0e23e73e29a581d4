WITH stored AS ${order_rows}
SELECT *
FROM (
    SELECT order_id, user_id, total, detected, folder_date,
           CASE WHEN order_id IS NULL THEN 'no_order_id'
                WHEN NOT EXISTS (FROM stored WHERE order_id = a.order_id) THEN 'order_missing'
                WHEN NOT EXISTS (
                    FROM stored WHERE order_id = a.order_id AND user_id IS NOT DISTINCT FROM a.user_id
                ) THEN 'user_differs'
                WHEN NOT EXISTS (
                    FROM stored WHERE order_id = a.order_id AND total IS NOT DISTINCT FROM a.total
                ) THEN 'total_differs'
                WHEN detected < (SELECT min(created) FROM stored WHERE order_id = a.order_id)
                    THEN 'detected_before_created'
           END AS problem
    FROM ${alert_rows} AS a
)
WHERE problem IS NOT NULL
