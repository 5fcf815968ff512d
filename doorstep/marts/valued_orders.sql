-- Orders with their date, customer city and unrounded total, net value and revenue.
SELECT
    *,
    created_at::DATE AS order_date,
    trim(split_part(address_text, ',', 1), ' ') AS address_city,
    coalesce(line_total, 0) AS total,
    total * (1 - coalesce(order_discount, 0) * 0.01) AS net,
    if(paid_at IS NULL, 0, net + coalesce(delivery_cost, 0)) AS order_revenue
FROM norm_orders
LEFT JOIN (
    SELECT order_id, sum(value) AS line_total FROM ${valued_lines} GROUP BY ALL
) USING (order_id)
