-- Repeated lines and assignments, and orders in more than one version.
SELECT
    'feed_line' AS check_name, order_id, item_id AS other_id, count(*) AS row_count,
    count(DISTINCT (
        item_quantity, item_canceled_quantity, item_price, item_discount, item_replaced_id
    )) AS variants
FROM deliveries_raw
WHERE order_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY ALL HAVING row_count > 1
UNION ALL
SELECT
    'feed_order', order_id, NULL, count(*),
    count(DISTINCT (
        user_id, store_id, address_text, created_at, paid_at, delivery_started_at, delivered_at,
        canceled_at, payment_type, order_discount, order_cancellation_reason, delivery_cost
    )) AS variants
FROM deliveries_raw
WHERE order_id IS NOT NULL
GROUP BY order_id HAVING variants > 1
UNION ALL
SELECT
    'stored_assignment', order_id, driver_id, count(*),
    count(DISTINCT (assigned_at, removed_at, is_final_driver))
FROM norm_delivery_history
GROUP BY ALL HAVING count(*) > 1
