-- Distinct orders and customers on the feed rows of each store and day.
SELECT
    created_at::DATE AS report_date,
    store_id,
    count(DISTINCT order_id) AS orders_created,
    count(DISTINCT order_id) FILTER (delivered_at IS NOT NULL) AS orders_delivered,
    count(DISTINCT order_id) FILTER (canceled_at IS NOT NULL) AS orders_canceled,
    count(DISTINCT user_id) AS unique_customers
FROM deliveries_raw
WHERE order_id IS NOT NULL AND store_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY ALL
