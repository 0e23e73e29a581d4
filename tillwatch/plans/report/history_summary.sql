WITH events AS (
    SELECT 1 AS part, 'order' AS kind, order_id, total, item_count FROM order_history
    UNION ALL BY NAME SELECT 1 AS part, 'alert' AS kind, order_id FROM alert_history
    UNION ALL BY NAME SELECT 1 AS part
)
SELECT * EXCLUDE (part) FROM ${headline_figures}
