-- Selling days whose commonest price differs from that of the selling day before.
WITH prices AS (
    SELECT store_id, item_id, created_at::DATE AS change_date, item_price, count(*) AS lines
    FROM ${valued_lines} JOIN norm_orders USING (order_id)
    GROUP BY ALL
),
days AS (
    SELECT
        store_id, item_id, change_date, first(item_price ORDER BY -lines, item_price) AS new_price
    FROM prices GROUP BY ALL
)
SELECT
    store_id, item_id, change_date,
    lag(change_date) OVER selling_days AS previous_date,
    lag(new_price) OVER selling_days AS old_price,
    new_price,
    (new_price - old_price)::DOUBLE / nullif(old_price, 0) AS change_ratio
FROM days
WINDOW selling_days AS (PARTITION BY store_id, item_id ORDER BY change_date)
QUALIFY old_price <> new_price
