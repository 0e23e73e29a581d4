-- Once the stream is consumed, the ranking is that of the whole history.
SELECT * FROM ${top_users_by_alerts}
