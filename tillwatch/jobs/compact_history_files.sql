SELECT kind, prefix, folder_date, count(file_text) AS files_before, count(line) AS line_count,
       coalesce(sum(strlen(line)), 0)::BIGINT AS byte_count, (count(line) + 4999) // 5000 AS files_after
FROM (SELECT * FROM ${file_rows} WHERE NOT hidden UNION ALL BY NAME SELECT * FROM ${file_lines})
GROUP BY kind, prefix, folder_date
