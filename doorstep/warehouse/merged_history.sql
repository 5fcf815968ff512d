-- The feed's assignments, and the stored ones of the orders that it has none for.
WITH fed_history AS ${rebuild_delivery_history}
FROM fed_history UNION ALL BY NAME FROM norm_delivery_history ANTI JOIN fed_history USING (order_id)
