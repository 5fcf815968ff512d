-- Every customer, and what is left of their details after the inactive ones are erased.
WITH customers AS (
    SELECT
        user_id,
        max(created_at) AS last_order_at,
        coalesce(last_order_at < TIMESTAMP '2025-01-01', true)
            AND user_id NOT IN (SELECT user_id FROM deliveries_raw WHERE user_id IS NOT NULL)
            AS is_erased,
        max(user_phone) AS phone,
        count(order_id) AS orders,
        count(*) FILTER (address_text = 'erased') AS erased_before
    FROM (FROM norm_users UNION ALL BY NAME FROM norm_orders)
    GROUP BY user_id
)
SELECT
    user_id,
    is_erased,
    last_order_at,
    if(is_erased AND phone IS NOT NULL, 'erased', phone) AS user_phone,
    if(is_erased, orders, erased_before) AS erased_addresses
FROM customers
