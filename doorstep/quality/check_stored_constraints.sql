-- Rows that break each declared constraint. A column's name here says which rule it counts.
WITH counts AS (
    SELECT
        'norm_users' AS table_name,
        count(*) FILTER (copies > 1) AS "primary_key user_id",
        count(*) - count(COLUMNS('^user_(id|phone)$')) AS "required \0",
        count(*) FILTER (length(user_phone) > 50) AS "length user_phone"
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS copies FROM norm_users)
    UNION ALL BY NAME
    SELECT
        'norm_stores' AS table_name,
        count(*) FILTER (copies > 1) AS "primary_key store_id",
        count(*) - count(COLUMNS('^store_(id|address)$')) AS "required \0"
    FROM (SELECT *, count(*) OVER (PARTITION BY store_id) AS copies FROM norm_stores)
    UNION ALL BY NAME
    SELECT
        'norm_items' AS table_name,
        count(*) FILTER (copies > 1) AS "primary_key item_id",
        count(*) - count(COLUMNS('^item_(id|title)$')) AS "required \0",
        count(*) FILTER (length(item_category) > 255) AS "length item_category"
    FROM (SELECT *, count(*) OVER (PARTITION BY item_id) AS copies FROM norm_items)
    UNION ALL BY NAME
    SELECT
        'norm_drivers' AS table_name,
        count(*) FILTER (copies > 1) AS "primary_key driver_id",
        count(*) - count(COLUMNS('^driver_(id|phone)$')) AS "required \0",
        count(*) FILTER (length(driver_phone) > 50) AS "length driver_phone"
    FROM (SELECT *, count(*) OVER (PARTITION BY driver_id) AS copies FROM norm_drivers)
    UNION ALL BY NAME
    SELECT
        'norm_orders' AS table_name,
        count(*) FILTER (copies > 1) AS "primary_key order_id",
        count(*) - count(COLUMNS('^(order_id|user_id|store_id|address_text|created_at)$'))
            AS "required \0",
        count(*) FILTER (payment_type NOT IN ('Сразу', 'постоплата курьеру'))
            AS "value payment_type",
        count(*) FILTER (length(payment_type) > 50) AS "length payment_type",
        0 AS "foreign_key user_id",
        0 AS "foreign_key store_id"
    FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS copies FROM norm_orders)
    UNION ALL BY NAME
    SELECT
        'norm_order_items' AS table_name,
        count(*) FILTER (copies > 1) AS "primary_key order_item_id",
        count(*) FILTER (pair_copies > 1) AS "unique order_id,item_id",
        count(*) - count(COLUMNS('^(order_item_id|order_id|item_id|item_quantity|item_price)$'))
            AS "required \0",
        count(*) FILTER (item_quantity < 1) AS "value item_quantity",
        count(*) FILTER (item_canceled_quantity < 0) AS "value item_canceled_quantity",
        0 AS "foreign_key order_id",
        0 AS "foreign_key item_id",
        0 AS "foreign_key item_replaced_id"
    FROM (
        SELECT
            *,
            count(*) OVER (PARTITION BY order_item_id) AS copies,
            count(*) OVER (PARTITION BY order_id, item_id) AS pair_copies
        FROM norm_order_items
    )
    UNION ALL BY NAME
    SELECT
        'norm_delivery_history' AS table_name,
        count(*) FILTER (copies > 1) AS "primary_key delivery_id",
        count(*) - count(COLUMNS('^(delivery_id|order_id|driver_id|assigned_at)$'))
            AS "required \0",
        0 AS "foreign_key order_id",
        0 AS "foreign_key driver_id"
    FROM (SELECT *, count(*) OVER (PARTITION BY delivery_id) AS copies FROM norm_delivery_history)
),
findings (table_name, rule_kind, column_name, violations) AS (
    SELECT table_name, split_part(rule, ' ', 1), split_part(rule, ' ', 2), violations
    FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE table_name) INTO NAME rule VALUE violations)
    UNION ALL
    SELECT table_name, 'foreign_key', column_name, orphan_rows FROM ${check_orphan_references}
)
SELECT table_name, rule_kind, column_name, sum(violations)::BIGINT AS violations
FROM findings
GROUP BY ALL
