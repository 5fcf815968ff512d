-- Interpolated percentiles of delivery minutes per store and month.
SELECT
    store_id,
    date_trunc('month', created_at)::DATE AS month_start,
    count(*) AS delivered_orders,
    quantile_cont(minutes, 0.5) AS p50_minutes,
    quantile_cont(minutes, 0.9) AS p90_minutes,
    quantile_cont(minutes, 0.99) AS p99_minutes,
    count(*) FILTER (minutes <= 60) / count(*) AS within_hour_share
FROM (SELECT *, (epoch_us(delivered_at) - epoch_us(created_at)) / 60e6 AS minutes FROM norm_orders)
WHERE minutes >= 0
GROUP BY ALL
