-- The drivers on each order's history rows, repeats included.
SELECT order_id, list(driver_id) AS drivers FROM norm_delivery_history GROUP BY ALL
