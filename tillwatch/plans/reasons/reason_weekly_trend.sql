WITH weekly AS (SELECT date_trunc('week', folder_date)::DATE AS week_start, razones FROM alert_history),
carried AS (
    SELECT week_start, razon, count(*) AS alert_rows
    FROM (SELECT week_start, unnest(list_distinct(razones)) AS razon FROM weekly)
    GROUP BY week_start, razon
)
SELECT *, alert_rows / (SELECT count(*) FROM weekly WHERE week_start = c.week_start) AS share,
       coalesce((SELECT alert_rows FROM carried WHERE razon = c.razon AND week_start = c.week_start - 7), 0)
           AS previous_rows,
       NOT EXISTS (FROM carried WHERE razon = c.razon AND week_start < c.week_start) AS is_new
FROM carried AS c
