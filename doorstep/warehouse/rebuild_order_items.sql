-- One line per order and item. Means are taken in whole cents; any unique order_item_id will do.
SELECT
    row_number() OVER () AS order_item_id,
    order_id,
    item_id,
    item_quantity,
    (sign(price) * ((2 * abs(price) + n) // (2 * n)) * 0.01)::DECIMAL(10, 2) AS item_price,
    (sign(discount) * ((2 * abs(discount) + n) // (2 * n)) * 0.01)::DECIMAL(5, 2) AS item_discount,
    item_canceled_quantity,
    item_replaced_id
FROM (
    SELECT
        order_id,
        item_id,
        count(*) AS n,
        coalesce(sum(item_quantity), 0)::BIGINT AS item_quantity,
        coalesce(sum(item_price * 100), 0)::BIGINT AS price,
        coalesce(sum(item_discount * 100), 0)::BIGINT AS discount,
        coalesce(sum(item_canceled_quantity), 0)::BIGINT AS item_canceled_quantity,
        max(item_replaced_id) AS item_replaced_id
    FROM deliveries_raw
    WHERE order_id IS NOT NULL AND item_id IS NOT NULL
    GROUP BY ALL
)
