SELECT event_type AS eventType, stored_at AS storedAt, order_id AS orderId, user_id AS userId,
       total, item_count AS itemCount, event_time AS createdAt, folder_date
FROM ${file_events}
WHERE kind = 'order'
