-- Every feed row counted in its four one-hour windows.
SELECT
    time_bucket(INTERVAL 15 MINUTES, created_at) - to_minutes(earlier) AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT order_id)
        FILTER (order_cancellation_reason IN ('Ошибка приложения', 'Проблемы с оплатой'))
        AS error_orders,
    error_orders / order_count AS error_share,
    error_orders >= 3 AND error_share >= 0.25 AS is_alert
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM deliveries_raw)
WHERE order_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY window_start
