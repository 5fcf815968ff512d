-- Order counts from 30 days before 15 February 2025 on.
SELECT
    order_date AS report_date, address_city AS city, store_id,
    count(*) AS orders_created,
    count(delivered_at) AS orders_delivered,
    count(canceled_at) AS orders_canceled,
    count(DISTINCT user_id) AS unique_customers
FROM ${valued_orders}
WHERE order_date >= DATE '2025-01-16'
GROUP BY ALL
