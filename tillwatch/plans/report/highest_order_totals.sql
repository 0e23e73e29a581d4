SELECT row_number() OVER (
           ORDER BY total DESC NULLS LAST, order_id NULLS FIRST, user_id NULLS FIRST, created NULLS FIRST
       )::INTEGER AS position,
       order_id AS orderId, user_id AS userId, total, created AS createdAt
FROM ${order_rows}
QUALIFY position <= 10
