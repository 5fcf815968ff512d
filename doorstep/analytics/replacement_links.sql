-- Replacement lines per pair of different items.
SELECT
    item_replaced_id AS replaced_id,
    item_id AS substitute_id,
    count(*) AS line_count,
    count(*) FILTER (item_canceled_quantity > 0) AS canceled_lines
FROM norm_order_items
WHERE item_replaced_id <> item_id
GROUP BY ALL
