-- The orders with at least one row that cannot be loaded.
SELECT
    order_id,
    count(*) AS row_count,
    count(*) FILTER (len(faults) > 0) AS bad_rows,
    array_to_string(list_sort(list_distinct(flatten(list(faults)))), ',') AS reasons
FROM (
    SELECT order_id, list_distinct([
        CASE WHEN order_id IS NULL OR user_id IS NULL OR store_id IS NULL
            OR address_text IS NULL OR created_at IS NULL THEN 'missing_order_field' END,
        CASE WHEN item_id IS NOT NULL
            AND (item_title IS NULL OR item_quantity IS NULL OR item_price IS NULL)
            THEN 'missing_line_field' END,
        CASE WHEN item_quantity < 1 THEN 'bad_quantity' END,
        CASE WHEN item_canceled_quantity < 0 THEN 'bad_canceled_quantity' END
    ]) AS faults
    FROM deliveries_raw
)
GROUP BY order_id
HAVING bad_rows > 0
