-- Canceled orders by stage.
SELECT
    store_id,
    date_trunc('month', created_at)::DATE AS month_start,
    order_cancellation_reason AS reason,
    coalesce(order_cancellation_reason IN ('Ошибка приложения', 'Проблемы с оплатой'), false)
        AS is_service_error,
    count(*) AS canceled_orders,
    count(*) FILTER (NOT was_delivered AND NOT had_started) AS before_dispatch,
    count(*) FILTER (NOT was_delivered AND had_started) AS on_the_way,
    count(*) FILTER (was_delivered) AS after_delivery,
    round(sum(total), 2) AS lost_turnover
FROM (
    SELECT
        *,
        (canceled_at > delivered_at) IS TRUE AS was_delivered,
        (canceled_at >= delivery_started_at) IS TRUE AS had_started
    FROM ${valued_orders}
)
WHERE canceled_at IS NOT NULL
GROUP BY ALL
