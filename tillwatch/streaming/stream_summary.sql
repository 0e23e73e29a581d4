-- Once both streams are consumed, the figures are those of the whole history.
SELECT * FROM ${history_summary}
