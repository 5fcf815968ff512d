-- The main orders mart over the orders that are not fully replaced, with the analysts' city,
-- money and driver rules.
WITH kept AS (
    SELECT * FROM norm_orders
    ANTI JOIN (
        SELECT order_id FROM norm_order_items GROUP BY ALL HAVING count(item_replaced_id) = count(*)
    ) USING (order_id)
),
main AS (WITH norm_orders AS (FROM kept) SELECT * FROM ${orders_daily}),
own AS (
    SELECT
        order_date,
        store_id,
        sum(line_total) AS sold,
        sum(order_revenue) FILTER (line_total IS NOT NULL OR paid_at IS NULL) AS earned,
        count(*) FILTER (line_total IS NOT NULL OR paid_at IS NULL) AS priced_orders,
        coalesce(max(list_unique(drivers)), 0)::BIGINT AS most_drivers
    FROM ${valued_orders}
    SEMI JOIN kept USING (order_id)
    LEFT JOIN ${order_drivers} USING (order_id)
    GROUP BY ALL
)
SELECT main.* REPLACE (
    coalesce(city, 'Неизвестно') AS city,
    round(sold, 2) AS turnover,
    round(earned, 2) AS revenue,
    round(earned * 0.3, 2) AS profit,
    round(earned, 2)::DOUBLE / priced_orders AS avg_check,
    round(earned, 2)::DOUBLE / unique_customers AS revenue_per_customer,
    most_drivers AS active_drivers
)
FROM main JOIN own USING (order_date, store_id)
