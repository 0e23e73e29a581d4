SELECT event_type AS eventType, stored_at AS storedAt, order_id AS orderId, user_id AS userId,
       total, razones, event_time AS detectedAt, folder_date
FROM ${file_events}
WHERE kind = 'alert'
