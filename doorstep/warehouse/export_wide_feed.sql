-- Every order with each of its lines and each of its drivers.
SELECT
    order_id, user_id, user_phone, address_text, created_at, paid_at, delivery_started_at,
    delivered_at, canceled_at, payment_type, item_id, item_title, item_category, item_quantity,
    item_price, item_canceled_quantity, item_replaced_id, order_discount, item_discount,
    order_cancellation_reason, driver_id, driver_phone, delivery_cost, store_id, store_address
FROM norm_orders
LEFT JOIN norm_order_items USING (order_id)
LEFT JOIN (SELECT DISTINCT order_id, driver_id FROM norm_delivery_history) USING (order_id)
LEFT JOIN norm_users USING (user_id)
LEFT JOIN norm_stores USING (store_id)
LEFT JOIN norm_items USING (item_id)
LEFT JOIN norm_drivers USING (driver_id)
