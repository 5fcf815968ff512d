-- Every feed row against every rule; the all-null row keeps the rules listed for an empty feed.
WITH outcomes AS (
    SELECT order_id, is_row, unnest([
        ('required', 'order_id', order_id IS NULL),
        ('required', 'user_id', user_id IS NULL),
        ('required', 'user_phone', user_phone IS NULL),
        ('required', 'address_text', address_text IS NULL),
        ('required', 'created_at', created_at IS NULL),
        ('required', 'item_id', item_id IS NULL),
        ('required', 'item_title', item_title IS NULL),
        ('required', 'item_quantity', item_quantity IS NULL),
        ('required', 'item_price', item_price IS NULL),
        ('required', 'store_id', store_id IS NULL),
        ('required', 'store_address', store_address IS NULL),
        ('required', 'driver_id', driver_id IS NULL AND driver_phone IS NOT NULL),
        ('required', 'driver_phone', driver_phone IS NULL AND driver_id IS NOT NULL),
        ('value', 'payment_type', payment_type NOT IN ('Сразу', 'постоплата курьеру')),
        ('value', 'item_quantity', item_quantity < 1),
        ('value', 'item_canceled_quantity', item_canceled_quantity < 0),
        ('length', 'user_phone', length(user_phone) > 50),
        ('length', 'driver_phone', length(driver_phone) > 50),
        ('length', 'payment_type', length(payment_type) > 50),
        ('length', 'item_category', length(item_category) > 100),
        ('length', 'item_title', length(item_title) > 255),
        ('length', 'order_cancellation_reason', length(order_cancellation_reason) > 255)
    ]::STRUCT(rule_kind VARCHAR, column_name VARCHAR, broken BOOLEAN)[], recursive := true)
    FROM (SELECT *, true AS is_row FROM deliveries_raw UNION ALL BY NAME SELECT false AS is_row)
)
SELECT
    rule_kind,
    column_name,
    count(*) FILTER (is_row AND broken) AS violations,
    count(DISTINCT order_id) FILTER (broken) AS orders_affected,
    violations = 0 AS passed
FROM outcomes
GROUP BY rule_kind, column_name
