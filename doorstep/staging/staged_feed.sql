-- The feed rows that fit the staging table, with empty text as null.
SELECT * REPLACE (
    nullif(user_phone, '') AS user_phone,
    nullif(address_text, '') AS address_text,
    nullif(payment_type, '') AS payment_type,
    nullif(item_title, '') AS item_title,
    nullif(item_category, '') AS item_category,
    nullif(order_cancellation_reason, '') AS order_cancellation_reason,
    nullif(driver_phone, '') AS driver_phone,
    nullif(store_address, '') AS store_address
)
FROM deliveries_raw
WHERE greatest(0, length(user_phone), length(driver_phone), length(payment_type)) <= 50
  AND greatest(0, length(item_category)) <= 100
  AND greatest(0, length(item_title), length(order_cancellation_reason)) <= 255
