-- The rows of the exported feed whose numbers and text fit the staging types.
WITH deliveries_raw AS (
    SELECT * REPLACE (
        try_cast(item_quantity AS INTEGER) AS item_quantity,
        try_cast(item_canceled_quantity AS INTEGER) AS item_canceled_quantity,
        try_cast(item_replaced_id AS BIGINT) AS item_replaced_id,
        try_cast(driver_id AS BIGINT) AS driver_id,
        try_cast(item_price::VARCHAR AS DECIMAL(10, 2)) AS item_price,
        try_cast(delivery_cost::VARCHAR AS DECIMAL(10, 2)) AS delivery_cost,
        try_cast(order_discount::VARCHAR AS DECIMAL(5, 2)) AS order_discount,
        try_cast(item_discount::VARCHAR AS DECIMAL(5, 2)) AS item_discount
    )
    FROM deliveries_drop
    WHERE [] = list_concat(
        [x FOR x IN [item_quantity::DOUBLE, item_canceled_quantity]
            IF NOT isnan(x) AND (x <> trunc(x) OR x < -pow(2, 31) OR x >= pow(2, 31))],
        [x FOR x IN [item_replaced_id, driver_id]
            IF NOT isnan(x) AND (x <> trunc(x) OR x < -pow(2, 63) OR x >= pow(2, 63))],
        [x FOR x IN [item_price, delivery_cost] IF NOT isnan(x) AND abs(x) >= 99999999.995],
        [x FOR x IN [order_discount, item_discount] IF NOT isnan(x) AND abs(x) >= 999.995]
    )
)
SELECT * FROM ${staged_feed}
