WITH RECURSIVE links AS MATERIALIZED ${user_links},
reached (user_id, origin) AS (
    SELECT user_id, user_id FROM links GROUP BY user_id HAVING user_id < min(other)
    UNION
    SELECT other, origin FROM reached JOIN links USING (user_id) WHERE other > origin
),
members AS (SELECT user_id, min(origin) AS ring_id FROM reached GROUP BY user_id)
SELECT user_id, ring_id, count(*) OVER ring AS ring_size,
       (SELECT count(*) FROM links WHERE user_id = members.user_id) AS linked_users,
       count(*) FILTER (user_id IN (SELECT user_id FROM alert_history)) OVER ring AS ring_alerted_users
FROM members
WINDOW ring AS (PARTITION BY ring_id)
