-- Each turn of a driver on an order, next to the turn before it.
WITH turns AS (
    SELECT * FROM norm_delivery_history
    QUALIFY driver_id IS DISTINCT FROM
        lag(driver_id) OVER (PARTITION BY order_id ORDER BY assigned_at, driver_id, delivery_id)
)
SELECT
    order_id,
    (row_number() OVER in_turn - 1)::INTEGER AS handover_no,
    store_id,
    lag(driver_id) OVER in_turn AS from_driver_id,
    driver_id AS to_driver_id,
    assigned_at AS handed_at,
    epoch(assigned_at - lag(assigned_at) OVER in_turn) AS held_seconds,
    delivered_at IS NOT NULL AS order_delivered
FROM turns JOIN norm_orders USING (order_id)
WINDOW in_turn AS (PARTITION BY order_id ORDER BY assigned_at, driver_id)
QUALIFY handover_no > 0
