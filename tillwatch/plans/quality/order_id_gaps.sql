SELECT id + 1 AS gap_start, next_id - 1 AS gap_end,
       (SELECT count(DISTINCT order_id) FROM alert_history WHERE order_id > id AND order_id < next_id)
           AS alerted_ids
FROM (
    SELECT id, lead(id) OVER (ORDER BY id) AS next_id
    FROM (SELECT DISTINCT order_id AS id FROM order_history WHERE order_id IS NOT NULL)
)
WHERE next_id::HUGEINT - id > 1
