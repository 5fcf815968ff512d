-- The orders mart by customer city.
SELECT
    order_date AS report_date,
    address_city AS city,
    store_id,
    round(sum(net), 2) AS turnover,
    round(sum(order_revenue), 2) AS revenue,
    round(sum(if(paid_at IS NULL, 0, net)), 2) AS profit,
    count(*) AS orders_created,
    count(delivered_at) AS orders_delivered,
    count(canceled_at) AS orders_canceled,
    count(*) FILTER (canceled_at > delivered_at) AS canceled_after_delivery,
    count(*) FILTER (order_cancellation_reason IN ('Ошибка приложения', 'Проблемы с оплатой'))
        AS canceled_service_error,
    count(DISTINCT user_id) AS unique_customers,
    revenue::DOUBLE / orders_created AS avg_order_value,
    orders_created / unique_customers AS orders_per_customer,
    revenue::DOUBLE / unique_customers AS revenue_per_customer,
    count(*) FILTER (len(drivers) > 1) AS driver_changes_count,
    list_unique(flatten(list(drivers)))::BIGINT AS active_drivers_count
FROM ${valued_orders} LEFT JOIN ${order_drivers} USING (order_id)
GROUP BY order_date, address_city, store_id
