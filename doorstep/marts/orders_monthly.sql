-- Monthly sums and unweighted daily means of the orders mart.
SELECT
    order_year, order_month, city, store_id,
    sum(COLUMNS('_orders$|canceled_after_delivery|service_error_cancels'))::BIGINT,
    mean(unique_customers) AS avg_unique_customers,
    sum(COLUMNS('^(turnover|revenue|profit)$')),
    mean(COLUMNS('avg_check|_per_customer')),
    sum(COLUMNS('orders_with_driver_change'))::BIGINT,
    mean(active_drivers) AS avg_active_drivers
FROM ${orders_daily}
GROUP BY ALL
