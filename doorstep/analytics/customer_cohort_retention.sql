-- Each weekly cohort's activity in every week from its first on.
WITH orders AS (
    SELECT
        user_id,
        date_trunc('week', created_at)::DATE AS week,
        min(date_trunc('week', created_at)::DATE) OVER (PARTITION BY user_id) AS cohort_week
    FROM norm_orders
),
grid AS (
    SELECT
        cohort_week,
        unnest(generate_series(0, ((SELECT max(week) FROM orders) - cohort_week) // 7))::INTEGER
            AS week_no,
        count(DISTINCT user_id) AS cohort_size
    FROM orders GROUP BY cohort_week
)
SELECT
    grid.*,
    count(DISTINCT user_id) AS active_customers,
    count(user_id) AS order_count,
    active_customers / cohort_size AS retention
FROM grid
LEFT JOIN orders ON orders.cohort_week = grid.cohort_week AND week = grid.cohort_week + 7 * week_no
GROUP BY grid.cohort_week, week_no, cohort_size
