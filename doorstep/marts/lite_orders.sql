-- One feed row per order, with its date and customer city.
SELECT
    order_id, user_id, store_id, delivered_at, canceled_at,
    created_at::DATE AS report_date,
    trim(string_split(address_text, ',')[1], ' ') AS city
FROM deliveries_raw
WHERE order_id IS NOT NULL AND created_at IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY created_at DESC, delivered_at DESC, canceled_at DESC, user_id DESC, store_id DESC,
        address_text DESC
)
