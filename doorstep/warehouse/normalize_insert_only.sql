-- Row counts of appending the feed's new keys to each table.
WITH stored AS ${stored_keys},
fed AS (
    SELECT * FROM ${usable_feed_ids}
    UNION ALL
    SELECT 'order_items', order_id || '/' || item_id FROM deliveries_raw
    WHERE item_quantity IS NOT NULL AND item_price IS NOT NULL
    UNION ALL
    SELECT
        'delivery_history',
        order_id || '/' || driver_id || '/' || coalesce(delivery_started_at, created_at)
            || (delivered_at IS NOT NULL)
    FROM deliveries_raw
)
SELECT *, rows_before + rows_inserted AS rows_after
FROM (
    SELECT
        table_name,
        (SELECT count(*) FROM stored WHERE table_name = fed.table_name) AS rows_before,
        count(key) AS feed_rows,
        count(DISTINCT key) FILTER (known IS NULL) AS rows_inserted
    FROM fed LEFT JOIN (SELECT DISTINCT *, true AS known FROM stored) USING (table_name, key)
    GROUP BY table_name
)
