-- The pairs of items that share at least three baskets.
WITH members AS (
    SELECT order_id, item_id, count(*) OVER (PARTITION BY item_id) AS orders
    FROM (SELECT DISTINCT order_id, item_id FROM ${valued_lines})
)
SELECT
    a.item_id AS item_a,
    b.item_id AS item_b,
    count(*) AS pair_orders,
    a.orders AS orders_a,
    b.orders AS orders_b,
    count(*) / a.orders AS confidence_a_to_b,
    count(*) / b.orders AS confidence_b_to_a,
    count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.orders * b.orders) AS lift
FROM members AS a JOIN members AS b ON a.order_id = b.order_id AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.orders, b.orders
HAVING count(*) >= 3
