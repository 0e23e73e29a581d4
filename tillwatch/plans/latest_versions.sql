-- The latest version of each order.
SELECT order_id, user_id, total, item_count, created, stored_at
FROM ${order_rows}
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY stored_at DESC NULLS LAST, total DESC NULLS LAST, item_count DESC NULLS LAST,
             user_id DESC NULLS LAST, created DESC NULLS LAST
) = 1
