-- The product mart by customer city, with popularity ranks.
WITH days AS (
    SELECT
        order_date AS report_date,
        address_city AS city,
        store_id,
        item_category,
        item_id,
        round(sum(value), 2) AS turnover,
        sum(item_quantity)::BIGINT AS ordered_units,
        sum(item_canceled_quantity)::BIGINT AS canceled_units,
        count(DISTINCT order_id) AS orders_with_item,
        count(DISTINCT order_id) FILTER (item_canceled_quantity > 0) AS orders_with_canceled_item,
        date_trunc('week', order_date) AS week,
        date_trunc('month', order_date) AS month
    FROM ${valued_lines} JOIN ${valued_orders} USING (order_id) JOIN norm_items USING (item_id)
    GROUP BY ALL
),
weeks AS (
    SELECT city, store_id, week, item_id,
        rank() OVER (PARTITION BY city, store_id, week ORDER BY -sum(ordered_units)) AS place
    FROM days GROUP BY city, store_id, week, item_id
),
months AS (
    SELECT city, store_id, month, item_id,
        rank() OVER (PARTITION BY city, store_id, month ORDER BY -sum(ordered_units)) AS place
    FROM days GROUP BY city, store_id, month, item_id
)
SELECT
    days.* EXCLUDE (week, month),
    rank() OVER (PARTITION BY city, store_id, report_date ORDER BY -ordered_units)
        AS popularity_rank_daily,
    weeks.place AS popularity_rank_weekly,
    months.place AS popularity_rank_monthly
FROM days
JOIN weeks USING (city, store_id, week, item_id)
JOIN months USING (city, store_id, month, item_id)
