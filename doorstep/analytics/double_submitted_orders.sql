-- Orders at most ten minutes after one with the same customer, store and basket.
WITH baskets AS (
    SELECT order_id, list_sort(list(DISTINCT [item_id, item_quantity])) AS basket
    FROM norm_order_items GROUP BY ALL
)
SELECT
    order_id,
    lag(order_id) OVER alike AS previous_order_id,
    user_id,
    store_id,
    (epoch_us(created_at) - epoch_us(lag(created_at) OVER alike)) / 1e6 AS gap_seconds,
    len(basket) AS line_count
FROM norm_orders JOIN baskets USING (order_id)
WINDOW alike AS (PARTITION BY user_id, store_id, basket ORDER BY created_at, order_id)
QUALIFY gap_seconds <= 600
