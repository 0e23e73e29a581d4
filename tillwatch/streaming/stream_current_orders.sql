-- Once the stream is consumed, the table holds the latest versions of the whole history.
SELECT * FROM ${latest_versions}
