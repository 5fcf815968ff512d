-- Monthly turnover per store and category, against the store's total and the month before.
WITH months AS (
    SELECT
        store_id, date_trunc('month', created_at)::DATE AS month_start, item_category,
        round(sum(value), 2) AS turnover
    FROM ${valued_lines} JOIN norm_orders USING (order_id) JOIN norm_items USING (item_id)
    GROUP BY ALL
)
SELECT
    m.*,
    m.turnover::DOUBLE / nullif(sum(m.turnover) OVER (PARTITION BY m.store_id, m.month_start), 0)
        AS turnover_share,
    p.turnover AS previous_turnover,
    (m.turnover - p.turnover)::DOUBLE / nullif(p.turnover, 0) AS growth
FROM months AS m
LEFT JOIN months AS p
    ON p.store_id = m.store_id
    AND p.item_category IS NOT DISTINCT FROM m.item_category
    AND p.month_start = m.month_start - INTERVAL 1 MONTH
