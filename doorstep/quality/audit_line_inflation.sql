-- Each order's lines as rebuilt from all feed rows, and from one row per set of copies.
WITH line_rows AS (FROM deliveries_raw WHERE order_id IS NOT NULL AND item_id IS NOT NULL),
single_rows AS (
    SELECT DISTINCT
        order_id, item_id, item_quantity, item_canceled_quantity, item_price, item_discount,
        item_replaced_id
    FROM line_rows
),
lines AS (
    SELECT true AS loaded, * FROM ${rebuild_order_items}
    UNION ALL
    SELECT false, * FROM (WITH deliveries_raw AS (FROM single_rows) FROM ${rebuild_order_items})
),
totals AS (
    SELECT
        order_id,
        loaded,
        sum(item_quantity) AS units,
        round(coalesce(sum(
            item_price::DECIMAL(20, 2) * item_quantity * (1 - item_discount * 0.01)
        ) FILTER (item_replaced_id IS NULL), 0), 2) AS turnover
    FROM lines
    GROUP BY ALL
)
SELECT
    order_id,
    n - sets AS surplus_rows,
    n - different AS resent_rows,
    driver_count,
    a.units AS loaded_units,
    b.units AS single_units,
    a.turnover AS loaded_turnover,
    b.turnover AS single_turnover,
    a.turnover - b.turnover AS excess_turnover
FROM (
    SELECT order_id, count(*) AS n, count(DISTINCT driver_id) AS driver_count
    FROM line_rows
    GROUP BY ALL
)
JOIN (SELECT order_id, count(*) AS sets FROM single_rows GROUP BY ALL) USING (order_id)
JOIN (
    SELECT order_id, count(*) AS different FROM (SELECT DISTINCT * FROM line_rows) GROUP BY ALL
) USING (order_id)
JOIN (FROM totals WHERE loaded) AS a USING (order_id)
JOIN (FROM totals WHERE NOT loaded) AS b USING (order_id)
WHERE n > sets
