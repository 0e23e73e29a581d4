WITH events AS (
    SELECT folder_date AS part, 'order' AS kind, order_id, total, item_count FROM order_history
    UNION ALL BY NAME SELECT folder_date AS part, 'alert' AS kind, order_id FROM alert_history
)
SELECT part AS folder_date, * EXCLUDE (part) FROM ${headline_figures}
