-- The items that sold in each store's month, numbered two ways.
SELECT
    * EXCLUDE (
        total_canceled_quantity, orders_with_item, orders_with_canceled_items, avg_cancel_rate,
        is_monthly_top_product, is_monthly_worst_product
    ),
    row_number() OVER (store_month ORDER BY -total_ordered_quantity, item_id) AS rank_by_quantity,
    row_number() OVER (store_month ORDER BY -item_turnover, item_id) AS rank_by_turnover
FROM ${product_sales_monthly}
WHERE total_ordered_quantity > 0 OR is_monthly_top_product = 1
WINDOW store_month AS (PARTITION BY store_id, sale_year, sale_month)
