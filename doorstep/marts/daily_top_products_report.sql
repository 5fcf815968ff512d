-- The first ten daily best sellers.
SELECT
    (row_number() OVER (ORDER BY sale_date, -total_ordered_quantity, store_id))::INTEGER AS row_no,
    sale_date, store_id, item_id, item_title, category, total_ordered_quantity, item_turnover
FROM ${product_sales_daily}
WHERE is_daily_top_product = 1
QUALIFY row_no <= 10
