-- Ids with several values of one attribute.
WITH sightings (attribute_name, entity_id, value) AS (
    SELECT 'user_phone', user_id, user_phone FROM deliveries_raw
    UNION ALL SELECT 'store_address', store_id, store_address FROM deliveries_raw
    UNION ALL SELECT 'item_title', item_id, item_title FROM deliveries_raw
    UNION ALL SELECT 'item_category', item_id, item_category FROM deliveries_raw
    UNION ALL SELECT 'driver_phone', driver_id, driver_phone FROM deliveries_raw
)
SELECT
    attribute_name,
    entity_id,
    count(*) AS value_count,
    sum(n)::BIGINT AS row_count,
    first(value ORDER BY n DESC, value) AS commonest_value,
    max(n) AS commonest_rows
FROM (SELECT *, count(*) AS n FROM sightings GROUP BY ALL)
WHERE entity_id IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
