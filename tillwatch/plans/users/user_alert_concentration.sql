SELECT user_id, count(*) AS alert_count, row_number() OVER ranking AS position,
       sum(count(*)) OVER ranking::BIGINT AS cumulative_alerts,
       cumulative_alerts / (SELECT count(*) FROM alert_history) AS cumulative_share
FROM alert_history
GROUP BY user_id
WINDOW ranking AS (ORDER BY count(*) DESC, user_id NULLS FIRST)
