-- The summary of two correct marts.
SELECT
    'orders_daily' AS table_name,
    count(*) AS row_count,
    min(order_date) AS min_date,
    max(order_date) AS max_date,
    count(DISTINCT store_id) AS stores_count,
    count(DISTINCT city) AS cities_count,
    NULL::BIGINT AS unique_items,
    NULL::BIGINT AS unique_categories,
    coalesce(sum(total_orders), 0)::BIGINT AS total_quantity,
    coalesce(sum(revenue), 0) AS total_amount,
    0::BIGINT AS violations
FROM ${orders_daily}
UNION ALL
SELECT
    'product_sales_daily', count(*), min(sale_date), max(sale_date),
    count(DISTINCT store_id), count(DISTINCT city),
    count(DISTINCT item_id), count(DISTINCT category),
    coalesce(sum(total_ordered_quantity), 0)::BIGINT, coalesce(sum(item_turnover), 0), 0
FROM ${product_sales_daily}
