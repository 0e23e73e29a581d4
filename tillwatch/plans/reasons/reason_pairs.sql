WITH members AS MATERIALIZED (
    SELECT alert, unnest(list_distinct(razones)) AS razon
    FROM (SELECT row_number() OVER () AS alert, razones FROM alert_history)
),
counted AS (SELECT *, count(*) OVER (PARTITION BY razon) AS reason_rows FROM members)
SELECT a.razon AS razon_a, b.razon AS razon_b, count(*) AS together,
       a.reason_rows AS rows_a, b.reason_rows AS rows_b,
       together / (rows_a + rows_b - together) AS overlap,
       together * (SELECT count(DISTINCT alert) FROM members) / (rows_a * rows_b) AS lift
FROM counted AS a
JOIN counted AS b ON a.alert = b.alert AND a.razon < b.razon
GROUP BY razon_a, razon_b, rows_a, rows_b
HAVING together >= 3
