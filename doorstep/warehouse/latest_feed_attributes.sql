-- The winning feed row of each user, store, item and driver.
SELECT entity, entity_id, attribute_value, item_category
FROM (
    SELECT 'items' AS entity, item_id AS entity_id, item_title AS attribute_value, item_category,
        created_at, order_id
    FROM deliveries_raw
    UNION ALL
    SELECT 'users', user_id, user_phone, NULL, created_at, order_id FROM deliveries_raw
    UNION ALL
    SELECT 'stores', store_id, store_address, NULL, created_at, order_id FROM deliveries_raw
    UNION ALL
    SELECT 'drivers', driver_id, driver_phone, NULL, created_at, order_id FROM deliveries_raw
)
WHERE entity_id IS NOT NULL AND attribute_value IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY entity, entity_id
    ORDER BY created_at DESC NULLS FIRST, order_id DESC, attribute_value DESC, item_category DESC
)
