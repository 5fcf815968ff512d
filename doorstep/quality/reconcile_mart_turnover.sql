-- Both marts' turnovers per store and day, and the lines that only the orders mart counts.
WITH products AS (
    SELECT sale_date AS order_date, store_id, sum(item_turnover) AS sold
    FROM ${product_sales_daily} GROUP BY ALL
),
unmatched AS (
    SELECT order_date, store_id, sum(value) AS lost, count(*) AS lines
    FROM ${valued_lines} JOIN ${valued_orders} USING (order_id)
    WHERE item_id NOT IN (SELECT item_id FROM norm_items)
       OR store_id NOT IN (SELECT store_id FROM norm_stores)
    GROUP BY ALL
)
SELECT
    order_date,
    store_id,
    turnover AS orders_turnover,
    coalesce(sold, 0) AS products_turnover,
    round(coalesce(lost, 0), 2) AS unmatched_turnover,
    coalesce(lines, 0) AS unmatched_lines,
    orders_turnover - products_turnover - unmatched_turnover AS rounding_gap,
    orders_turnover = products_turnover AS marts_agree
FROM ${orders_daily}
LEFT JOIN products USING (order_date, store_id)
LEFT JOIN unmatched USING (order_date, store_id)
