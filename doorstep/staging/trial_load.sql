-- The 10,000 earliest feed rows.
SELECT *
FROM deliveries_raw
ORDER BY created_at, order_id, item_id, COLUMNS(*)
LIMIT 10000
