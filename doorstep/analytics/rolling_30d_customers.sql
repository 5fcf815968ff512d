-- Each store day joined with all orders of its 30-day window.
WITH orders AS (
    SELECT
        store_id, user_id, created_at::DATE AS day,
        min(created_at::DATE) OVER (PARTITION BY store_id, user_id) AS first_day
    FROM norm_orders
),
windows AS (
    SELECT c.store_id, order_date AS report_date, user_id, first_day, count(day) AS orders
    FROM ${store_calendar} AS c
    LEFT JOIN orders AS o ON o.store_id = c.store_id AND order_date - day BETWEEN 0 AND 29
    GROUP BY ALL
)
SELECT
    store_id,
    report_date,
    count(user_id) AS active_customers,
    count(*) FILTER (orders > 1) AS repeat_customers,
    count(*) FILTER (report_date - first_day <= 29) AS new_customers
FROM windows
GROUP BY ALL
