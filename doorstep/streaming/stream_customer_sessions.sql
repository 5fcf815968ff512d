-- Each customer's orders, cut wherever more than 30 minutes pass.
SELECT
    user_id,
    min(created_at) AS first_order_at,
    max(created_at) AS last_order_at,
    count(*) AS order_count,
    coalesce(sum(delivery_cost), 0) AS delivery_cost
FROM (
    SELECT
        *,
        count(*) FILTER (pause > INTERVAL 30 MINUTES)
            OVER (PARTITION BY user_id ORDER BY created_at)
            AS session
    FROM (
        SELECT
            *, created_at - lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) AS pause
        FROM norm_orders
    )
)
GROUP BY user_id, session
