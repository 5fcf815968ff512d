-- Each order's winning feed row, with the payment type and defaults of the data model.
SELECT
    order_id, user_id, store_id, address_text,
    created_at, paid_at, delivery_started_at, delivered_at, canceled_at,
    if(contains(lower(f.payment_type), 'сразу'), 'Сразу', 'постоплата курьеру') AS payment_type,
    coalesce(f.order_discount, 0)::DECIMAL(5, 2) AS order_discount,
    order_cancellation_reason,
    coalesce(f.delivery_cost, 0)::DECIMAL(10, 2) AS delivery_cost
FROM deliveries_raw AS f
WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND store_id IS NOT NULL
  AND address_text IS NOT NULL AND created_at IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY created_at DESC, delivered_at DESC, canceled_at DESC, user_id DESC, store_id DESC,
        address_text DESC, paid_at DESC, delivery_started_at DESC, f.payment_type DESC,
        f.order_discount DESC, order_cancellation_reason DESC, f.delivery_cost DESC
)
