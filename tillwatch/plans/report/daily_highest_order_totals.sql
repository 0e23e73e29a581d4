WITH greatest_totals AS (
    SELECT folder_date, order_id, user_id, total
    FROM order_history
    WHERE order_id IS NOT NULL AND total IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY folder_date, order_id ORDER BY total DESC, user_id NULLS LAST
    ) = 1
)
SELECT folder_date,
       row_number() OVER (PARTITION BY folder_date ORDER BY total DESC, order_id)::INTEGER AS position,
       order_id, user_id, total, ${is_alerted} AS alerted
FROM greatest_totals AS o
QUALIFY position <= 10
