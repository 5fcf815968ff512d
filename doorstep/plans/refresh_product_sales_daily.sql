-- The product mart of the merged tables in the feed's months, and of the stored ones in all others.
WITH merged_orders AS ${upsert_orders},
merged_lines AS ${merged_lines},
merged_dimensions AS ${upsert_dimensions},
touched AS (
    SELECT last_day(created_at::DATE) FROM merged_orders SEMI JOIN deliveries_raw USING (order_id)
)
SELECT *, false AS refreshed
FROM ${product_sales_daily}
WHERE last_day(sale_date) NOT IN (FROM touched)
UNION ALL
SELECT *, true FROM (
    WITH norm_orders AS (FROM merged_orders),
    norm_order_items AS (FROM merged_lines),
    norm_stores (store_id, store_address) AS (
        SELECT entity_id, attribute_value FROM merged_dimensions WHERE entity = 'stores'
    ),
    norm_items (item_id, item_title, item_category) AS (
        SELECT entity_id, attribute_value, item_category FROM merged_dimensions
        WHERE entity = 'items'
    )
    SELECT * FROM ${product_sales_daily}
)
WHERE last_day(sale_date) IN (FROM touched)
