-- Each user with all the users that a chain of shared numbers leads to.
WITH RECURSIVE phones AS (
    SELECT user_id, right(regexp_replace(user_phone, '[^0-9]', '', 'g'), 10) AS number
    FROM (
        SELECT user_id, user_phone FROM norm_users
        UNION SELECT user_id, user_phone FROM deliveries_raw
    )
    WHERE user_id IS NOT NULL
),
numbers AS (SELECT DISTINCT * FROM phones WHERE length(number) = 10 AND number <> '0000000000'),
reach (user_id, other) AS (
    SELECT user_id, user_id FROM phones
    UNION
    SELECT reach.user_id, b.user_id
    FROM reach JOIN numbers AS a ON a.user_id = other JOIN numbers AS b USING (number)
)
SELECT
    user_id,
    min(other) AS group_id,
    count(*) AS group_size,
    (SELECT count(*) FROM numbers WHERE numbers.user_id = reach.user_id) AS number_count
FROM reach
GROUP BY user_id
