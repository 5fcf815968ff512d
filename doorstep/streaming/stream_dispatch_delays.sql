-- Each order with its earliest assignment within 30 minutes, if any.
SELECT
    o.order_id, store_id, created_at, assigned_at, driver_id,
    epoch(assigned_at - created_at) AS wait_seconds,
    assigned_at IS NULL AS is_delayed
FROM norm_orders AS o
LEFT JOIN norm_delivery_history AS h
    ON h.order_id = o.order_id
    AND assigned_at BETWEEN created_at AND created_at + INTERVAL 30 MINUTES
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY assigned_at, driver_id) = 1
