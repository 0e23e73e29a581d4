-- The non-blank lines of the visible files.
SELECT *
FROM (
    SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT * EXCLUDE (file_text), string_split_regex(file_text, '\r\n|\r|\n') AS lines
        FROM ${file_rows}
        WHERE NOT hidden
    )
)
WHERE regexp_matches(line, '[^ \t]')
