WITH users AS (FROM ${user_alert_counts} WHERE n > 0),
moments AS (SELECT avg(k / n) AS m, avg(k * (k - 1) / (n * (n - 1))) AS q FROM users WHERE n >= 5)
SELECT user_id, n AS order_count, k AS alerted_orders, m AS prior_rate,
       CASE WHEN q > m * m THEN (m - q) / (q - m * m) END AS prior_weight,
       coalesce((k + prior_weight * m) / (n + prior_weight), m) AS smoothed_rate
FROM users, moments
