-- Writing the history and reading it back changes nothing.
SELECT * FROM ${history_summary}
