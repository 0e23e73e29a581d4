SELECT 'ALERT' AS eventType, order_id AS orderId, user_id AS userId, total,
       list_where(['Monto alto (> $500.00)', 'Cantidad inusual de ítems'],
                  [(total > 500) IS TRUE, (item_count >= 8) IS TRUE]) AS razones,
       coalesce(created::DATE, folder_date) AS folder_date
FROM ${order_rows}
WHERE total > 500 OR item_count >= 8
