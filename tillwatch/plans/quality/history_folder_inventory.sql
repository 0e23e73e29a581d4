SELECT kind, prefix, folder_date,
       count(*) FILTER (hidden) AS hidden_files,
       count(*) FILTER (NOT hidden) AS file_count,
       count(*) FILTER (NOT hidden AND events IS NULL) AS empty_files,
       coalesce(sum(strlen(file_text)) FILTER (NOT hidden), 0)::BIGINT AS byte_count,
       coalesce(sum(events), 0)::BIGINT AS event_rows,
       max(modified_at) FILTER (NOT hidden) AS last_modified
FROM ${file_rows}
LEFT JOIN (
    SELECT kind, file_path, count(*) AS events FROM ${file_objects} GROUP BY kind, file_path
) USING (kind, file_path)
GROUP BY kind, prefix, folder_date
