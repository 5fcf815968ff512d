-- Every order counted in nine groupings.
SELECT
    period_kind,
    date_trunc(period_kind, order_date)::DATE AS period_start,
    place_kind,
    if(place_kind = 'all', NULL, coalesce(o.city, 'Неизвестно')) AS city,
    if(place_kind = 'store', o.store_id, NULL) AS store_id,
    count(*) AS total_orders,
    count(canceled_at) AS canceled_orders,
    count(DISTINCT user_id) AS unique_customers,
    round(sum(order_revenue), 2) AS revenue
FROM (
    SELECT *, unnest(['store', 'city', 'all']) AS place_kind
    FROM (SELECT *, unnest(['day', 'month', 'year']) AS period_kind FROM ${valued_orders})
    LEFT JOIN ${store_cities} USING (store_id)
) AS o
GROUP BY ALL
