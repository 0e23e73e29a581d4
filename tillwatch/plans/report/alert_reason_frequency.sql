SELECT razon, count(*) AS "count", row_number() OVER (ORDER BY count(*) DESC, razon) AS position
FROM (SELECT unnest(razones) AS razon FROM alert_history)
WHERE razon IS NOT NULL
GROUP BY razon
