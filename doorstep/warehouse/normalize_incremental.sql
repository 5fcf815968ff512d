-- Row counts of an upsert in which only the feed's own orders get new lines and history.
SELECT
    table_name,
    rows_before,
    CASE table_name
        WHEN 'order_items' THEN (SELECT count(*) FROM ${merged_lines})
        WHEN 'delivery_history' THEN (SELECT count(*) FROM ${merged_history})
        ELSE rows_after
    END AS rows_after
FROM ${normalize_upsert}
