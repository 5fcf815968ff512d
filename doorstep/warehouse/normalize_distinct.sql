-- Key counts of the feed's distinct entities and of its lines.
WITH keys AS (
    SELECT 'users' AS table_name, user_id::VARCHAR AS key
    FROM deliveries_raw GROUP BY user_id, user_phone
    UNION ALL SELECT 'stores', store_id FROM deliveries_raw GROUP BY store_id, store_address
    UNION ALL SELECT 'drivers', driver_id FROM deliveries_raw GROUP BY driver_id, driver_phone
    UNION ALL
    SELECT 'items', item_id FROM deliveries_raw GROUP BY item_id, item_title, item_category
    UNION ALL
    SELECT 'orders', order_id FROM deliveries_raw
    GROUP BY order_id, user_id, store_id, address_text, created_at, paid_at, delivery_started_at,
        delivered_at, canceled_at, payment_type, order_discount, order_cancellation_reason,
        delivery_cost
    UNION ALL SELECT 'order_items', order_id || '/' || item_id FROM deliveries_raw
),
copies AS (
    SELECT table_name, key, count(*) AS n FROM keys GROUP BY ALL
    UNION ALL
    SELECT unnest(['users', 'stores', 'items', 'drivers', 'orders', 'order_items']), NULL, 0
)
SELECT
    table_name,
    sum(n)::BIGINT AS row_count,
    sum(n) FILTER (key IS NULL)::BIGINT AS null_key_rows,
    count(key) AS distinct_keys,
    count(key) FILTER (n > 1) AS repeated_keys
FROM copies
GROUP BY ALL
