WITH placed AS (
    SELECT user_id, min(folder_date) AS day, ${is_alerted} AS alerted
    FROM order_history AS o
    WHERE user_id IS NOT NULL AND order_id IS NOT NULL
    GROUP BY user_id, order_id
),
visits AS (
    SELECT day = min(day) OVER (PARTITION BY user_id) AS first_visit, bool_or(alerted) AS alerted,
           day, lead(day) OVER (PARTITION BY user_id ORDER BY day) AS next_day
    FROM placed
    GROUP BY user_id, day
),
waits AS (
    SELECT first_visit, alerted,
           (coalesce(next_day, (SELECT max(folder_date) FROM order_history)) - day)::INT AS wait_days,
           count(next_day) AS returned_visits, count(*) - count(next_day) AS open_visits
    FROM visits
    GROUP BY ALL
),
at_risk AS (
    SELECT first_visit, alerted, wait_days,
           sum(returned_visits + open_visits)
               OVER (PARTITION BY first_visit, alerted ORDER BY wait_days DESC)::BIGINT AS waiting_visits,
           returned_visits, open_visits
    FROM waits
)
SELECT *,
       1 - product(1 - returned_visits / waiting_visits)
           OVER (PARTITION BY first_visit, alerted ORDER BY wait_days) AS return_share
FROM at_risk
