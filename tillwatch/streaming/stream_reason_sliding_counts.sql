SELECT time_bucket(INTERVAL 15 MINUTE, detected) - to_minutes(earlier) AS window_start,
       razon, count(*) AS occurrences
FROM (SELECT detected, unnest(razones) AS razon FROM ${alert_rows}), range(0, 60, 15) AS steps (earlier)
WHERE detected IS NOT NULL AND razon IS NOT NULL
GROUP BY window_start, razon
