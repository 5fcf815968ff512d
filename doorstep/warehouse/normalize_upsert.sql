-- Row counts of an upsert of five tables and a rebuild of the other two.
WITH stored AS ${stored_keys},
fed AS (
    SELECT * FROM ${usable_feed_ids}
    UNION ALL SELECT 'order_items', order_id || '/' || item_id FROM deliveries_raw
    UNION ALL SELECT 'delivery_history', order_id || '/' || driver_id FROM deliveries_raw
),
counts AS (
    SELECT
        table_name,
        table_name IN ('order_items', 'delivery_history') AS rebuilt,
        (SELECT count(*) FROM stored WHERE table_name = fed.table_name) AS rows_before,
        count(key) AS feed_rows,
        count(DISTINCT key) AS feed_keys,
        count(DISTINCT key) FILTER (known IS NULL) AS new_keys
    FROM fed LEFT JOIN (SELECT DISTINCT *, true AS known FROM stored) USING (table_name, key)
    GROUP BY table_name
)
SELECT
    table_name, rows_before, feed_rows, feed_keys,
    if(rebuilt, feed_keys, new_keys) AS rows_inserted,
    if(rebuilt, feed_keys, rows_before + new_keys) AS rows_after
FROM counts
