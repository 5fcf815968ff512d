-- The feed's lines, and the stored lines of the orders that it has none for.
WITH fed_lines AS ${rebuild_order_items}
FROM fed_lines UNION ALL BY NAME FROM norm_order_items ANTI JOIN fed_lines USING (order_id)
