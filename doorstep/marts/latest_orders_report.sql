-- The five latest orders of stored users and stores.
SELECT
    (row_number() OVER (ORDER BY created_at DESC, order_id DESC))::INTEGER AS row_no,
    order_id, user_phone, store_address, created_at, payment_type, delivery_cost,
    coalesce(items, 0) AS items_count,
    units AS total_items,
    list_value AS order_total
FROM norm_orders
JOIN norm_users USING (user_id)
JOIN norm_stores USING (store_id)
LEFT JOIN (
    SELECT
        order_id,
        count(DISTINCT item_id) AS items,
        sum(item_quantity)::BIGINT AS units,
        sum(item_price::DECIMAL(20, 2) * item_quantity) AS list_value
    FROM norm_order_items
    GROUP BY ALL
) USING (order_id)
QUALIFY row_no <= 5
