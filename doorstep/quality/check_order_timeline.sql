-- Each order with each timeline rule that it breaks.
SELECT * FROM (
    SELECT
        order_id,
        unnest([
            CASE WHEN paid_at < created_at OR delivery_started_at < created_at
                OR delivered_at < created_at OR canceled_at < created_at THEN 'before_creation' END,
            CASE WHEN delivered_at < delivery_started_at THEN 'delivered_before_start' END,
            CASE WHEN delivered_at IS NOT NULL AND delivery_started_at IS NULL
                THEN 'delivered_without_start' END,
            CASE WHEN delivered_at > canceled_at THEN 'delivered_after_cancel' END,
            CASE WHEN (canceled_at IS NULL) <> (order_cancellation_reason IS NULL)
                THEN 'reason_mismatch' END,
            CASE WHEN delivered_at IS NOT NULL AND finals IS NULL THEN 'no_final_driver' END,
            CASE WHEN finals > 1 THEN 'several_final_drivers' END
        ]) AS rule_name,
        store_id
    FROM norm_orders
    LEFT JOIN (
        SELECT order_id, count(DISTINCT driver_id) AS finals
        FROM norm_delivery_history WHERE is_final_driver GROUP BY ALL
    ) USING (order_id)
)
WHERE rule_name IS NOT NULL
