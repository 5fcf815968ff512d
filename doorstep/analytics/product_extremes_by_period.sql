-- The first and last item by units in each store's day, week and month.
SELECT
    period_kind, period_start, store_id,
    count(*) AS items_sold,
    first(item_id ORDER BY -units, item_id) AS top_item_id,
    max(units) AS top_units,
    last(item_id ORDER BY -units, item_id) AS worst_item_id,
    min(units) AS worst_units
FROM (
    SELECT
        period_kind, date_trunc(period_kind, created_at)::DATE AS period_start, store_id, item_id,
        sum(item_quantity)::BIGINT AS units
    FROM ${valued_lines}
    JOIN (SELECT *, unnest(['day', 'week', 'month']) AS period_kind FROM norm_orders)
        USING (order_id)
    GROUP BY ALL
)
GROUP BY ALL
