-- Orders per step, and the mean seconds to the steps that did not precede the order.
SELECT
    store_id,
    date_trunc('week', created_at)::DATE AS week_start,
    payment_type,
    count(*) AS created_orders,
    count(paid_at) AS paid_orders,
    count(delivery_started_at) AS started_orders,
    count(delivered_at) AS delivered_orders,
    count(canceled_at) AS canceled_orders,
    count(*) FILTER (delivered_at IS NULL AND canceled_at IS NULL) AS open_orders,
    avg(epoch(paid_at - created_at)) FILTER (paid_at >= created_at) AS mean_seconds_to_pay,
    avg(epoch(delivery_started_at - created_at)) FILTER (delivery_started_at >= created_at)
        AS mean_seconds_to_start,
    avg(epoch(delivered_at - created_at)) FILTER (delivered_at >= created_at)
        AS mean_seconds_to_deliver
FROM norm_orders
GROUP BY ALL
