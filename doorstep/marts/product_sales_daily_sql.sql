-- Item days of all stores; the first and last item of each day and month are flagged.
SELECT
    * EXCLUDE (month_total)
        REPLACE (coalesce(city, 'Неизвестно') AS city)
        RENAME (category AS item_category),
    if(total_ordered_quantity > 0, total_canceled_quantity / total_ordered_quantity, 0)
        AS cancel_rate,
    lag(0, 1, 1) OVER in_day AS is_daily_top_product,
    lead(0, 1, 1) OVER in_day AS is_daily_worst_product,
    (item_id = first_value(item_id) OVER in_month)::INTEGER AS is_monthly_top_product,
    (item_id = last_value(item_id) OVER in_month)::INTEGER AS is_monthly_worst_product
FROM (
    SELECT
        *,
        sum(total_ordered_quantity) OVER (PARTITION BY store_id, item_id, last_day(sale_date))
            AS month_total
    FROM ${item_days}
)
WINDOW
    in_day AS (PARTITION BY store_id, sale_date ORDER BY -total_ordered_quantity, item_id),
    in_month AS (
        PARTITION BY store_id, last_day(sale_date) ORDER BY -month_total, item_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
