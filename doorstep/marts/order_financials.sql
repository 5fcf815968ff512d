-- Each order's amounts, rounded only at the end.
SELECT
    order_id, user_id, store_id, order_date,
    coalesce(lines, 0) AS line_count,
    coalesce(listed, 0) AS list_value,
    round(total, 2) AS turnover,
    round(order_revenue, 2) AS revenue,
    round(order_revenue * 0.3, 2) AS profit,
    round(coalesce(canceled, 0) * (1 - coalesce(order_discount, 0) * 0.01), 2) AS canceled_value
FROM ${valued_orders}
LEFT JOIN (
    SELECT
        order_id,
        count(*) AS lines,
        sum(item_price::DECIMAL(20, 2) * item_quantity) AS listed,
        sum(
            item_price::DECIMAL(20, 2) * item_canceled_quantity
                * (1 - coalesce(item_discount, 0) * 0.01)
        ) AS canceled
    FROM ${valued_lines}
    GROUP BY ALL
) USING (order_id)
