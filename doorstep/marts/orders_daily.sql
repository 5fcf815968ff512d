-- Order counts, money, customers and drivers per store and day.
SELECT
    year(order_date)::INTEGER AS order_year,
    month(order_date)::INTEGER AS order_month,
    order_date,
    city,
    store_id,
    count(*) AS total_orders,
    count(paid_at) AS paid_orders,
    count(delivered_at) AS delivered_orders,
    count(canceled_at) AS canceled_orders,
    count(*) FILTER (canceled_at > delivered_at) AS canceled_after_delivery,
    count(*) FILTER (order_cancellation_reason IN ('Ошибка приложения', 'Проблемы с оплатой'))
        AS service_error_cancels,
    count(DISTINCT user_id) AS unique_customers,
    round(sum(total), 2) AS turnover,
    round(sum(order_revenue), 2) AS revenue,
    round(sum(order_revenue) * 0.3, 2) AS profit,
    revenue::DOUBLE / total_orders AS avg_check,
    total_orders / unique_customers AS orders_per_customer,
    revenue::DOUBLE / unique_customers AS revenue_per_customer,
    count(*) FILTER (len(drivers) > 1) AS orders_with_driver_change,
    list_unique(flatten(list(drivers)))::BIGINT AS active_drivers,
    dayname(order_date) AS day_of_week
FROM ${valued_orders}
LEFT JOIN ${store_cities} USING (store_id)
LEFT JOIN ${order_drivers} USING (order_id)
GROUP BY order_date, city, store_id
