WITH active AS (
    SELECT user_id, week, min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM (SELECT DISTINCT user_id, date_trunc('week', folder_date)::DATE AS week FROM order_history)
    WHERE user_id IS NOT NULL
),
cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM active GROUP BY cohort_week)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_since, cohort_size,
       count(*) AS active_users,
       count(*) FILTER (EXISTS (
           FROM alert_history WHERE user_id = active.user_id AND date_trunc('week', folder_date) = week
       )) AS alerted_users,
       active_users / cohort_size AS retention
FROM active JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, weeks_since, cohort_size
