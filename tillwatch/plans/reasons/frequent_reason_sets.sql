-- Grows each frequent set by one greater reason at a time, keeping the orders that contain it.
WITH RECURSIVE reasons AS ${order_reasons},
population AS (SELECT count(DISTINCT order_id) AS orders FROM reasons),
contained (order_id, razones) AS (
    SELECT DISTINCT order_id, []::VARCHAR[] FROM reasons
    UNION ALL
    SELECT order_id, list_append(razones, razon)
    FROM contained JOIN reasons USING (order_id)
    WHERE razones = [] OR razon > razones[-1]
    QUALIFY count(*) OVER (PARTITION BY razones, razon)
        >= (SELECT greatest(3, (orders + 199) // 200) FROM population)
),
sets AS (SELECT razones, count(*) AS order_count FROM contained WHERE razones <> [] GROUP BY razones)
SELECT razones, len(razones)::INTEGER AS set_size, order_count,
       order_count / (SELECT orders FROM population) AS support,
       NOT EXISTS (
           FROM sets WHERE len(razones) > len(s.razones) AND list_has_all(razones, s.razones)
       ) AS is_maximal
FROM sets AS s
