SELECT order_id,
       strftime(created, 'year=%Y/month=%m/day=%d') AS folder,
       '{"eventType":"CREATED","storedAt":"' || strftime(stored_at, '%Y-%m-%d %H:%M:%S')
           || '","orderId":' || order_id || ',"userId":' || user_id || ',"total":' || total
           || ',"itemCount":' || item_count
           || ',"createdAt":[' || strftime(created, '%Y,%-m,%-d,%-H,%-M,%-S,')
           || (microsecond(created) % 1000000 * 1000) || ']}' AS line
FROM ${order_rows}
WHERE line IS NOT NULL
