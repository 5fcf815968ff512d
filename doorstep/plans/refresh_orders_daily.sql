-- The orders mart built afresh from the merged tables.
WITH merged_orders AS ${upsert_orders},
merged_lines AS ${merged_lines},
merged_history AS ${merged_history}
SELECT
    *,
    order_date IN (
        SELECT created_at::DATE FROM merged_orders SEMI JOIN deliveries_raw USING (order_id)
    ) AS refreshed
FROM (
    WITH norm_orders AS (FROM merged_orders),
    norm_order_items AS (FROM merged_lines),
    norm_delivery_history AS (FROM merged_history)
    SELECT * FROM ${orders_daily}
)
