-- Monthly sums, mean cancel rate and flags of the product mart.
SELECT
    sale_year, sale_month, city, store_id, item_id, item_title, category,
    sum(COLUMNS('^total_|^orders_with_'))::BIGINT,
    sum(COLUMNS('item_turnover')),
    mean(cancel_rate) AS avg_cancel_rate,
    max(COLUMNS('^is_monthly_'))
FROM ${product_sales_daily}
GROUP BY ALL
