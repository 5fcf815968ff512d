-- Item units from 30 days before 15 February 2025 on, replacement lines included.
SELECT
    order_date AS report_date, address_city AS city, store_id, item_category, item_id,
    sum(item_quantity)::BIGINT AS ordered_units,
    sum(item_canceled_quantity)::BIGINT AS canceled_units,
    count(DISTINCT order_id) AS orders_with_item
FROM ${valued_orders} JOIN norm_order_items USING (order_id) JOIN norm_items USING (item_id)
WHERE order_date >= DATE '2025-01-16'
GROUP BY ALL
