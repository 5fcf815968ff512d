-- Frequent item sets, grown one item at a time together with the baskets that hold them.
WITH RECURSIVE members AS (SELECT DISTINCT order_id, item_id FROM ${valued_lines}),
holders (item_ids, order_id, n) AS (
    SELECT []::BIGINT[], order_id, count(*) OVER () FROM members GROUP BY order_id
    UNION ALL
    SELECT list_append(item_ids, item_id), order_id, n
    FROM holders JOIN members USING (order_id)
    WHERE coalesce(item_id > item_ids[-1], true)
    QUALIFY count(*) OVER (PARTITION BY item_ids, item_id) >= greatest(5, (n + 199) // 200)
)
SELECT
    item_ids, len(item_ids)::INTEGER AS set_size, count(*) AS order_count, count(*) / n AS support
FROM holders
WHERE len(item_ids) > 1
GROUP BY item_ids, n
