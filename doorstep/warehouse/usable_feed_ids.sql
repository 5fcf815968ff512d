-- Per feed row and table with a single id: that id, or null if the row is of no use to the table.
SELECT 'users' AS table_name, if(user_phone IS NULL, NULL, user_id)::VARCHAR AS key
FROM deliveries_raw
UNION ALL SELECT 'stores', if(store_address IS NULL, NULL, store_id) FROM deliveries_raw
UNION ALL SELECT 'items', if(item_title IS NULL, NULL, item_id) FROM deliveries_raw
UNION ALL SELECT 'drivers', if(driver_phone IS NULL, NULL, driver_id) FROM deliveries_raw
UNION ALL
SELECT 'orders', order_id FROM deliveries_raw
WHERE user_id IS NOT NULL AND store_id IS NOT NULL
  AND address_text IS NOT NULL AND created_at IS NOT NULL
UNION ALL
SELECT
    unnest(['users', 'stores', 'items', 'drivers', 'orders', 'order_items', 'delivery_history']),
    NULL
