-- Every date from each store's first order to its last.
SELECT
    store_id,
    unnest(generate_series(min(created_at)::DATE, max(created_at)::DATE, INTERVAL 1 DAY))::DATE
        AS order_date
FROM norm_orders
GROUP BY store_id
