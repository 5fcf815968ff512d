-- Each foreign key's values that the parent table lacks.
WITH orphans (table_name, column_name, missing_id, row_id) AS (
    SELECT 'norm_orders', 'user_id', user_id, order_id
    FROM norm_orders ANTI JOIN norm_users USING (user_id)
    UNION ALL
    SELECT 'norm_orders', 'store_id', store_id, order_id
    FROM norm_orders ANTI JOIN norm_stores USING (store_id)
    UNION ALL
    SELECT 'norm_order_items', 'order_id', order_id, order_item_id
    FROM norm_order_items ANTI JOIN norm_orders USING (order_id)
    UNION ALL
    SELECT 'norm_order_items', 'item_id', item_id, order_item_id
    FROM norm_order_items ANTI JOIN norm_items USING (item_id)
    UNION ALL
    SELECT 'norm_order_items', 'item_replaced_id', item_replaced_id, order_item_id
    FROM norm_order_items ANTI JOIN norm_items ON norm_items.item_id = item_replaced_id
    UNION ALL
    SELECT 'norm_delivery_history', 'order_id', order_id, delivery_id
    FROM norm_delivery_history ANTI JOIN norm_orders USING (order_id)
    UNION ALL
    SELECT 'norm_delivery_history', 'driver_id', driver_id, delivery_id
    FROM norm_delivery_history ANTI JOIN norm_drivers USING (driver_id)
)
SELECT table_name, column_name, missing_id, count(*) AS orphan_rows, min(row_id) AS first_row_id
FROM orphans
WHERE missing_id IS NOT NULL
GROUP BY ALL
