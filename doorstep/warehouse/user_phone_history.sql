-- Each user's phones as consecutive versions.
WITH sightings AS (
    SELECT user_id, created_at, max(user_phone) AS user_phone
    FROM deliveries_raw
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL AND user_phone <> ''
    GROUP BY ALL
),
changes AS (
    SELECT * FROM sightings
    QUALIFY user_phone IS DISTINCT FROM
        lag(user_phone) OVER (PARTITION BY user_id ORDER BY created_at)
)
SELECT
    user_id,
    (row_number() OVER in_time)::INTEGER AS version_no,
    user_phone,
    created_at AS valid_from,
    lead(created_at) OVER in_time AS valid_to,
    lead(created_at) OVER in_time IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY user_id ORDER BY created_at)
