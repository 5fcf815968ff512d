-- Each item under the smallest id that reaches it. Only items without a smaller neighbour can be
-- that id, so the search starts from those.
WITH RECURSIVE links (item_id, other) AS (
    SELECT replaced_id, substitute_id FROM ${replacement_links}
    UNION SELECT substitute_id, replaced_id FROM ${replacement_links}
),
reach (item_id, origin) AS (
    SELECT item_id, item_id FROM links GROUP BY item_id HAVING min(other) > item_id
    UNION SELECT other, origin FROM reach JOIN links USING (item_id) WHERE other > origin
)
SELECT item_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, neighbour_count
FROM (SELECT item_id, min(origin) AS group_id FROM reach GROUP BY ALL)
JOIN (SELECT item_id, count(*) AS neighbour_count FROM links GROUP BY ALL) USING (item_id)
