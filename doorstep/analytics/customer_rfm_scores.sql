-- Paying customers scored by the share of customers that are strictly worse.
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY -recency_days) - 1) // count(*) OVER ())::INTEGER
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER
        AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INTEGER AS revenue_score
FROM (
    SELECT
        user_id,
        (max(max(order_date)) OVER () - max(order_date))::INTEGER AS recency_days,
        count(*) AS frequency,
        round(sum(order_revenue), 2) AS revenue
    FROM ${valued_orders}
    WHERE paid_at IS NOT NULL
    GROUP BY user_id
)
