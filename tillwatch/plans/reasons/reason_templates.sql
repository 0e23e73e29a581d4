WITH plain AS (
    SELECT *, translate(regexp_replace(lower(razon), '[\x{0300}-\x{036F}]', '', 'g'), 'áéíóúüñ', 'aeiouun') AS text
    FROM ${alert_reason_frequency}
)
SELECT trim(regexp_replace(regexp_replace(text, '[0-9]+', '#', 'g'), '[ \t\r\n\xA0]+', ' ', 'g'), ' ')
           AS template,
       sum("count")::BIGINT AS occurrences, count(*) AS variants,
       arg_min(razon, position) AS commonest_text
FROM plain
GROUP BY template
HAVING template <> ''
