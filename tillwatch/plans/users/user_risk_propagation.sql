-- Each step halves the error, so sixty steps leave none that a double could show.
WITH RECURSIVE links AS MATERIALIZED ${user_links},
users AS MATERIALIZED (
    SELECT user_id, (k + 1) / (n + 20) AS own_risk, count(*) AS linked_users
    FROM links JOIN ${user_alert_counts} USING (user_id)
    GROUP BY ALL
),
risks (step, other, risk) AS (
    SELECT 0, user_id, own_risk FROM users
    UNION ALL
    SELECT step + 1, user_id, 0.5 * own_risk + 0.5 * avg(risk)
    FROM risks JOIN links USING (other) JOIN users USING (user_id)
    WHERE step < 60
    GROUP BY step, user_id, own_risk
)
SELECT users.*, risk FROM users JOIN risks ON other = user_id AND step = 60
