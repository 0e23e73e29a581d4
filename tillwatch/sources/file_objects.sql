-- One row per event in a line: its JSON "object", which is null if the line is broken.
WITH first_values AS (
    SELECT *,
           CASE WHEN json_valid(line) THEN line
                ELSE [line[:n] FOR n IN range(1, length(line)) IF json_valid(line[:n])][1]
           END::JSON AS value
    FROM ${file_lines}
),
candidates AS (
    SELECT * EXCLUDE (value),
           CASE json_type(value) WHEN 'ARRAY' THEN json_extract(value, '$[*]') ELSE [value] END AS items
    FROM first_values
)
SELECT * EXCLUDE (items),
       unnest(CASE WHEN [item FOR item IN items IF json_type(item) IS DISTINCT FROM 'OBJECT'] = []
                   THEN items ELSE [NULL] END) AS object
FROM candidates
