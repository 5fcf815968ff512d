-- Undiscounted item sales straight from the feed.
WITH lines AS (
    SELECT
        order_id, item_id, item_quantity, item_price, item_canceled_quantity,
        first_value(f.item_category) OVER (
            PARTITION BY item_id ORDER BY created_at DESC, order_id DESC, f.item_category DESC
        ) AS item_category
    FROM deliveries_raw AS f
    WHERE order_id IS NOT NULL AND created_at IS NOT NULL AND item_id IS NOT NULL
)
SELECT
    report_date, city, store_id, item_category, item_id,
    sum(item_price::DECIMAL(20, 2) * item_quantity) AS turnover,
    sum(item_quantity)::BIGINT AS ordered_units,
    sum(item_canceled_quantity)::BIGINT AS canceled_units,
    count(DISTINCT order_id) AS orders_with_item
FROM lines JOIN ${lite_orders} USING (order_id)
GROUP BY ALL
