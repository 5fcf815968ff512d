-- Items with positive turnover by their running share of it.
SELECT
    item_id, turnover, turnover_rank,
    running::DOUBLE / total AS running_share,
    CASE
        WHEN running - turnover < total * 0.80 THEN 'A'
        WHEN running - turnover < total * 0.95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (
    SELECT
        *,
        row_number() OVER (ORDER BY -turnover, item_id) AS turnover_rank,
        sum(turnover) OVER (ORDER BY -turnover, item_id) AS running,
        sum(turnover) OVER () AS total
    FROM (SELECT item_id, round(sum(value), 2) AS turnover FROM ${valued_lines} GROUP BY ALL)
    WHERE turnover > 0
)
