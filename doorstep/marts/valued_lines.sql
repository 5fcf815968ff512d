-- The lines that replace nothing, with their unrounded value after the line discount.
SELECT
    *,
    (item_price::DECIMAL(20, 2) * item_quantity * (1 - coalesce(item_discount, 0) * 0.01))
        ::DECIMAL(26, 6) AS value
FROM norm_order_items
WHERE item_replaced_id IS NULL
