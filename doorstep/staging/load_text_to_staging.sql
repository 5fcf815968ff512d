-- The text lines whose 25 fields are all well formed and fit the staging types.
WITH lines AS (
    SELECT line_no, [nullif(x, '') FOR x IN string_split(raw_line, chr(9))] AS f
    FROM deliveries_text
),
deliveries_raw AS (
    SELECT
        line_no,
        try_cast(f[1] AS BIGINT) AS order_id,
        try_cast(f[2] AS BIGINT) AS user_id,
        f[3] AS user_phone,
        f[4] AS address_text,
        try_cast(f[5] AS TIMESTAMP) AS created_at,
        try_cast(f[6] AS TIMESTAMP) AS paid_at,
        try_cast(f[7] AS TIMESTAMP) AS delivery_started_at,
        try_cast(f[8] AS TIMESTAMP) AS delivered_at,
        try_cast(f[9] AS TIMESTAMP) AS canceled_at,
        f[10] AS payment_type,
        try_cast(f[11] AS BIGINT) AS item_id,
        f[12] AS item_title,
        f[13] AS item_category,
        try_cast(f[14] AS INTEGER) AS item_quantity,
        try_cast(f[15] AS DECIMAL(10, 2)) AS item_price,
        try_cast(f[16] AS INTEGER) AS item_canceled_quantity,
        try_cast(f[17] AS BIGINT) AS item_replaced_id,
        try_cast(f[18] AS DECIMAL(5, 2)) AS order_discount,
        try_cast(f[19] AS DECIMAL(5, 2)) AS item_discount,
        f[20] AS order_cancellation_reason,
        try_cast(f[21] AS BIGINT) AS driver_id,
        f[22] AS driver_phone,
        try_cast(f[23] AS DECIMAL(10, 2)) AS delivery_cost,
        try_cast(f[24] AS BIGINT) AS store_id,
        f[25] AS store_address
    FROM lines
    WHERE len(f) = 25 AND [] = list_concat(
        [x FOR x IN [f[1], f[2], f[11], f[14], f[16], f[17], f[21], f[24]]
            IF NOT regexp_full_match(x, '-?[0-9]+(\.0+)?')],
        [x FOR x IN [f[15], f[18], f[19], f[23]]
            IF NOT regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?')],
        [x FOR x IN f[5:9]
            IF x < '0001'
            OR NOT regexp_full_match(x, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')],
        [x FOR x IN f[5:9] IF x <> '' AND try_cast(x AS TIMESTAMP) IS NULL],
        [x FOR x IN [f[1], f[2], f[11], f[17], f[21], f[24]]
            IF x <> '' AND try_cast(x AS BIGINT) IS NULL],
        [x FOR x IN [f[14], f[16]] IF x <> '' AND try_cast(x AS INTEGER) IS NULL],
        [x FOR x IN [f[15], f[23]]
            IF try_cast(regexp_extract(x, '\d+\.?\d{0,3}') AS DOUBLE) >= 99999999.995],
        [x FOR x IN [f[18], f[19]]
            IF try_cast(regexp_extract(x, '\d+\.?\d{0,3}') AS DOUBLE) >= 999.995]
    )
)
SELECT * FROM ${staged_feed}
