-- Stored orders that the feed leaves alone, those it gives new status times, and new orders.
WITH fed AS ${latest_feed_orders}
SELECT * EXCLUDE (loaded_at), 'unchanged' AS merge_action
FROM norm_orders ANTI JOIN fed USING (order_id)
UNION ALL
SELECT
    s.* EXCLUDE (loaded_at) REPLACE (
        f.paid_at AS paid_at, f.delivery_started_at AS delivery_started_at,
        f.delivered_at AS delivered_at, f.canceled_at AS canceled_at
    ),
    if(
        [s.paid_at, s.delivery_started_at, s.delivered_at, s.canceled_at]
            IS DISTINCT FROM [f.paid_at, f.delivery_started_at, f.delivered_at, f.canceled_at],
        'updated', 'unchanged'
    )
FROM norm_orders AS s JOIN fed AS f USING (order_id)
UNION ALL
SELECT *, 'inserted' FROM fed ANTI JOIN norm_orders USING (order_id)
