WITH events AS ${file_events}
SELECT 'highest-order-totals' AS report,
       row_number() OVER (
           ORDER BY total DESC NULLS LAST, order_id NULLS FIRST, user_id NULLS FIRST,
                    event_time NULLS FIRST
       ) AS position,
       order_id AS orderId, user_id AS userId, total,
       date_trunc('millisecond', event_time) AS createdAt
FROM events
WHERE kind = 'order'
QUALIFY position <= 10

UNION ALL BY NAME

SELECT 'alert-reason-frequency' AS report,
       row_number() OVER (ORDER BY count(*) DESC, reason) AS position,
       regexp_replace(reason, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS razon, count(*) AS "count"
FROM (SELECT unnest(razones) AS reason FROM events WHERE kind = 'alert')
WHERE reason IS NOT NULL
GROUP BY reason

UNION ALL BY NAME

SELECT 'top-users-by-alerts' AS report,
       row_number() OVER (ORDER BY count(*) DESC, user_id NULLS FIRST) AS position,
       user_id AS userId, count(*) AS "count"
FROM events
WHERE kind = 'alert'
GROUP BY user_id
QUALIFY position <= 10
