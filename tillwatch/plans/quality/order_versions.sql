WITH starts AS (
    SELECT order_id, user_id, total, item_count, stored_at, row_number() OVER in_order AS place
    FROM ${order_rows}
    WHERE order_id IS NOT NULL AND stored_at IS NOT NULL
    WINDOW in_order AS (
        PARTITION BY order_id
        ORDER BY stored_at, total NULLS FIRST, item_count NULLS FIRST, user_id NULLS FIRST
    )
    QUALIFY place = 1 OR lag(user_id) OVER in_order IS DISTINCT FROM user_id
        OR lag(total) OVER in_order IS DISTINCT FROM total
        OR lag(item_count) OVER in_order IS DISTINCT FROM item_count
)
SELECT order_id, row_number() OVER in_order::INTEGER AS version, user_id, total, item_count,
       stored_at AS valid_from, lead(stored_at) OVER in_order AS valid_to
FROM starts
WINDOW in_order AS (PARTITION BY order_id ORDER BY place)
