-- Order counts straight from the feed.
SELECT
    report_date, city, store_id,
    count(*) AS orders_created,
    count(delivered_at) AS orders_delivered,
    count(canceled_at) AS orders_canceled,
    count(DISTINCT user_id) AS unique_customers
FROM ${lite_orders}
GROUP BY ALL
