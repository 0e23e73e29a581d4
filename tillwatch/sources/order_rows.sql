-- The order history with its time decoded. Times are UTC without a zone.
SELECT * EXCLUDE (parts) REPLACE (make_timestamp(epoch_us(stored_at)) AS stored_at),
       ${decoded_time} AS created
FROM (SELECT *, created_at AS parts FROM order_history)
