-- The three most used substitutes of each replaced item.
SELECT
    replaced_id,
    substitute_id,
    (row_number() OVER (PARTITION BY replaced_id ORDER BY -line_count, substitute_id))::INTEGER
        AS substitute_rank,
    line_count,
    canceled_lines,
    line_count / sum(line_count) OVER (PARTITION BY replaced_id) AS line_share,
    a.item_category = b.item_category AS same_category
FROM ${replacement_links}
LEFT JOIN norm_items AS a ON a.item_id = replaced_id
LEFT JOIN norm_items AS b ON b.item_id = substitute_id
QUALIFY substitute_rank <= 3
