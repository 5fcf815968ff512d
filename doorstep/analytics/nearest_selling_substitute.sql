-- A search backwards from the selling items, in which an item keeps its first answer.
WITH RECURSIVE links AS ${replacement_links},
reach (item_id, substitute_id, hops) USING KEY (item_id) AS (
    SELECT DISTINCT item_id, item_id, 0
    FROM norm_order_items JOIN norm_orders USING (order_id)
    WHERE created_at::DATE >= (SELECT max(created_at)::DATE - 6 FROM norm_orders)
    UNION ALL
    SELECT replaced_id, min(reach.substitute_id), min(hops) + 1
    FROM reach JOIN links ON links.substitute_id = reach.item_id
    WHERE replaced_id NOT IN (SELECT item_id FROM recurring.reach)
    GROUP BY replaced_id
)
SELECT item_id, substitute_id, hops
FROM (SELECT DISTINCT replaced_id AS item_id FROM links) LEFT JOIN reach USING (item_id)
WHERE hops IS DISTINCT FROM 0
