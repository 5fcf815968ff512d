-- The stored lines, and the cheapest feed row of each other pair under any unused id.
SELECT * EXCLUDE (loaded_at), false AS is_new FROM norm_order_items
UNION ALL
SELECT
    (SELECT coalesce(max(order_item_id), 0) FROM norm_order_items) + row_number() OVER (),
    order_id, item_id, item_quantity, item_price, item_discount, item_canceled_quantity,
    item_replaced_id, true
FROM deliveries_raw ANTI JOIN norm_order_items USING (order_id, item_id)
WHERE order_id IS NOT NULL AND item_id IS NOT NULL
  AND item_quantity IS NOT NULL AND item_price IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id, item_id
    ORDER BY item_price, item_quantity, item_discount, item_canceled_quantity, item_replaced_id
)
