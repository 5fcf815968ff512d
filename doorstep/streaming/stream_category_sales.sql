-- Sales of all lines per day, store and category.
SELECT
    created_at::DATE AS sale_date,
    store_id,
    item_category,
    count(*) AS line_count,
    sum(item_quantity)::BIGINT AS ordered_units,
    coalesce(sum(item_canceled_quantity), 0)::BIGINT AS canceled_units,
    round(sum(value), 2) AS turnover
FROM ${valued_lines} JOIN norm_orders USING (order_id) LEFT JOIN norm_items USING (item_id)
GROUP BY ALL
