-- The tables of a first night: each inner WITH puts one stage's output in place of a table.
WITH staged AS ${staged_feed}
SELECT * FROM (
    WITH deliveries_raw AS (FROM staged),
    attributes AS ${latest_feed_attributes},
    norm_stores (store_id, store_address) AS (
        SELECT entity_id, attribute_value FROM attributes WHERE entity = 'stores'
    ),
    norm_items (item_id, item_title, item_category) AS (
        SELECT entity_id, attribute_value, item_category FROM attributes WHERE entity = 'items'
    ),
    norm_orders AS ${latest_feed_orders},
    norm_order_items AS ${rebuild_order_items},
    norm_delivery_history AS ${rebuild_delivery_history}
    SELECT
        'orders_daily' AS table_name, count(*) AS row_count,
        min(order_date) AS min_date, max(order_date) AS max_date, sum(revenue) AS total_amount
    FROM ${orders_daily}
    UNION ALL
    SELECT 'product_sales_daily', count(*), min(sale_date), max(sale_date), sum(item_turnover)
    FROM ${product_sales_daily}
    UNION ALL
    SELECT *, NULL, NULL, NULL FROM (
        SELECT 'staging', count(*) FROM staged
        UNION ALL SELECT 'users', count(*) FROM attributes WHERE entity = 'users'
        UNION ALL SELECT 'drivers', count(*) FROM attributes WHERE entity = 'drivers'
        UNION ALL SELECT 'stores', count(*) FROM norm_stores
        UNION ALL SELECT 'items', count(*) FROM norm_items
        UNION ALL SELECT 'orders', count(*) FROM norm_orders
        UNION ALL SELECT 'order_items', count(*) FROM norm_order_items
        UNION ALL SELECT 'delivery_history', count(*) FROM norm_delivery_history
    )
)
