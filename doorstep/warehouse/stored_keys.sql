-- Every stored row's table and natural key, as text; a key with a null part is null.
SELECT 'users' AS table_name, user_id::VARCHAR AS key FROM norm_users
UNION ALL SELECT 'stores', store_id FROM norm_stores
UNION ALL SELECT 'items', item_id FROM norm_items
UNION ALL SELECT 'drivers', driver_id FROM norm_drivers
UNION ALL SELECT 'orders', order_id FROM norm_orders
UNION ALL SELECT 'order_items', order_id || '/' || item_id FROM norm_order_items
UNION ALL
SELECT 'delivery_history', order_id || '/' || driver_id || '/' || assigned_at || is_final_driver
FROM norm_delivery_history
