-- The alert history with its time decoded. Times are UTC without a zone.
SELECT * EXCLUDE (parts) REPLACE (make_timestamp(epoch_us(stored_at)) AS stored_at),
       ${decoded_time} AS detected
FROM (SELECT *, detected_at AS parts FROM alert_history)
