-- Every order's revenue before and after the merge, and the changes summed by their cause.
WITH merged_orders AS ${upsert_orders},
merged_lines AS ${merged_lines},
days AS (
    SELECT
        a.order_date,
        a.store_id,
        count(*) FILTER (a.order_revenue IS DISTINCT FROM b.order_revenue) AS restated_orders,
        round(coalesce(sum(b.order_revenue), 0), 2) AS revenue_before,
        round(coalesce(sum(a.order_revenue) FILTER (b.order_id IS NULL), 0), 2) AS late_amount,
        round(coalesce(sum(a.order_revenue - b.order_revenue)
            FILTER ((a.paid_at IS NULL) <> (b.paid_at IS NULL)), 0), 2) AS payment_amount,
        round(coalesce(sum(a.order_revenue - b.order_revenue)
            FILTER ((a.paid_at IS NULL) = (b.paid_at IS NULL)), 0), 2) AS lines_amount,
        round(sum(a.order_revenue), 2) AS revenue_after
    FROM (
        WITH norm_orders AS (FROM merged_orders), norm_order_items AS (FROM merged_lines)
        FROM ${valued_orders}
    ) AS a
    LEFT JOIN ${valued_orders} AS b ON a.order_id = b.order_id
    WHERE a.order_date <= (SELECT max(created_at)::DATE FROM norm_orders)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (revenue_after),
    revenue_after - revenue_before - late_amount - payment_amount - lines_amount AS rounding_gap,
    revenue_after
FROM days
WHERE restated_orders > 0
