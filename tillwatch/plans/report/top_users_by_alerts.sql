SELECT row_number() OVER (ORDER BY count(*) DESC, user_id NULLS FIRST)::INTEGER AS position,
       user_id AS userId, count(*) AS alertCount
FROM alert_history
GROUP BY user_id
QUALIFY position <= 10
