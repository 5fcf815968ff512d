-- What is left of three tables without the orders from before December 2024.
WITH all_rows AS (
    SELECT 'orders' AS table_name, order_id FROM norm_orders
    UNION ALL SELECT 'order_items', order_id FROM norm_order_items
    UNION ALL SELECT 'delivery_history', order_id FROM norm_delivery_history
    UNION ALL SELECT unnest(['orders', 'order_items', 'delivery_history']), NULL
),
expired AS (SELECT order_id, true AS gone FROM norm_orders WHERE created_at < DATE '2024-12-01')
SELECT
    table_name,
    count(order_id) AS rows_before,
    count(gone) AS rows_deleted,
    count(order_id) FILTER (gone IS NULL) AS rows_after,
    count(DISTINCT order_id) FILTER (gone IS NULL) AS orders_after
FROM all_rows LEFT JOIN expired USING (order_id)
GROUP BY ALL
