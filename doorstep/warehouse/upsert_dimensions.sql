-- The four dimensions after the feed's latest values have replaced the stored ones.
WITH stored AS (
    SELECT 'items' AS entity, item_id AS entity_id, item_title AS attribute_value, item_category
    FROM norm_items
    UNION ALL SELECT 'users', user_id, user_phone, NULL FROM norm_users
    UNION ALL SELECT 'stores', store_id, store_address, NULL FROM norm_stores
    UNION ALL SELECT 'drivers', driver_id, driver_phone, NULL FROM norm_drivers
)
SELECT
    entity,
    entity_id,
    coalesce(f.attribute_value, s.attribute_value) AS attribute_value,
    if(f.entity_id IS NULL, s.item_category, f.item_category) AS item_category,
    CASE
        WHEN s.entity_id IS NULL THEN 'inserted'
        WHEN f.entity_id IS NULL THEN 'unchanged'
        WHEN f.attribute_value <> s.attribute_value THEN 'updated'
        WHEN f.item_category IS DISTINCT FROM s.item_category THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
FROM stored AS s FULL JOIN ${latest_feed_attributes} AS f USING (entity, entity_id)
