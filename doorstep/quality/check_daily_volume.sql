-- Each store's daily orders against the same weekday of the four weeks before.
WITH calendar AS (
    SELECT
        store_id,
        unnest(generate_series(
            min(created_at)::DATE, (SELECT max(created_at)::DATE FROM norm_orders), INTERVAL 1 DAY
        ))::DATE AS order_date
    FROM norm_orders GROUP BY store_id
),
days AS (
    SELECT store_id, order_date, count(order_id) AS order_count
    FROM calendar LEFT JOIN ${valued_orders} USING (store_id, order_date)
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN usual_count IS NULL OR usual_count = 0 THEN 'unknown'
        WHEN order_count <= usual_count / 2 THEN 'low'
        WHEN order_count >= usual_count * 2 THEN 'high'
        ELSE 'normal'
    END AS verdict
FROM (
    SELECT days.*, if(count(e.order_count) = 4, median(e.order_count), NULL) AS usual_count
    FROM days
    LEFT JOIN days AS e
        ON e.store_id = days.store_id AND days.order_date - e.order_date IN (7, 14, 21, 28)
    GROUP BY ALL
)
