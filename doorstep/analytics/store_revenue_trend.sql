-- Daily revenue per store with its moving figures.
SELECT
    *,
    avg(revenue) OVER (PARTITION BY store_id ORDER BY order_date ROWS 6 PRECEDING) AS mean_7d,
    sum(revenue) OVER (PARTITION BY store_id, last_day(order_date) ORDER BY order_date)
        AS month_to_date,
    revenue - lag(revenue, 7) OVER (PARTITION BY store_id ORDER BY order_date) AS week_change
FROM (
    SELECT store_id, order_date, round(coalesce(sum(order_revenue), 0), 2) AS revenue
    FROM ${store_calendar} LEFT JOIN ${valued_orders} USING (store_id, order_date)
    GROUP BY ALL
)
