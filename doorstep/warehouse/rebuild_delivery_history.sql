-- One assignment per order and driver; any unique delivery_id will do.
SELECT
    row_number() OVER () AS delivery_id,
    order_id,
    driver_id,
    min(coalesce(delivery_started_at, created_at)) AS assigned_at,
    max(coalesce(delivered_at, canceled_at)) AS removed_at,
    count(delivered_at) > 0 AS is_final_driver
FROM deliveries_raw
WHERE order_id IS NOT NULL AND driver_id IS NOT NULL
GROUP BY order_id, driver_id
