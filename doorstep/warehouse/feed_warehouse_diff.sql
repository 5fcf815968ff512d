-- The columns in which a stored order and its winning feed row differ.
WITH fed AS (
    FROM (SELECT order_id, COLUMNS(* EXCLUDE (order_id))::VARCHAR FROM ${latest_feed_orders})
    UNPIVOT INCLUDE NULLS (fed_value FOR column_name IN (COLUMNS(* EXCLUDE (order_id))))
),
kept AS (
    FROM (SELECT order_id, COLUMNS(* EXCLUDE (order_id, loaded_at))::VARCHAR FROM norm_orders)
    UNPIVOT INCLUDE NULLS (kept_value FOR column_name IN (COLUMNS(* EXCLUDE (order_id))))
)
SELECT
    order_id,
    column_name,
    CASE
        WHEN kept_value IS NULL THEN 'filled' WHEN fed_value IS NULL THEN 'cleared' ELSE 'changed'
    END AS change_kind,
    column_name IN ('paid_at', 'delivery_started_at', 'delivered_at', 'canceled_at') AS applied
FROM fed JOIN kept USING (order_id, column_name)
WHERE fed_value IS DISTINCT FROM kept_value
