-- New York is four hours behind UTC if that fits the clock, otherwise five.
SELECT kind, order_id, clock AS utc_time,
       clock + to_hours(
           CASE timezone('America/New_York', timezone('UTC', clock + INTERVAL 4 HOUR))
               WHEN clock THEN 4 ELSE 5 END
       ) AS new_york_time
FROM (
    SELECT 'order' AS kind, order_id, created AS clock FROM ${order_rows}
    UNION ALL SELECT 'alert', order_id, detected FROM ${alert_rows}
)
