-- Sales of stored items per day and store; the city is null for a store that is not stored.
SELECT
    year(order_date)::INTEGER AS sale_year,
    month(order_date)::INTEGER AS sale_month,
    order_date AS sale_date,
    city,
    store_id,
    item_id,
    item_title,
    item_category AS category,
    sum(item_quantity)::BIGINT AS total_ordered_quantity,
    sum(item_canceled_quantity)::BIGINT AS total_canceled_quantity,
    count(DISTINCT order_id) AS orders_with_item,
    count(DISTINCT order_id) FILTER (item_canceled_quantity > 0) AS orders_with_canceled_items,
    round(sum(value), 2) AS item_turnover
FROM ${valued_lines}
JOIN ${valued_orders} USING (order_id)
JOIN norm_items USING (item_id)
LEFT JOIN ${store_cities} USING (store_id)
GROUP BY ALL
