-- A peak can only begin when a delivery does, so those under way are counted at each start.
WITH spans AS (
    SELECT
        store_id,
        delivery_started_at AS started,
        coalesce(delivered_at, canceled_at) AS ended,
        unnest(range(started::DATE, ended, INTERVAL 1 DAY)) AS midnight
    FROM norm_orders
    WHERE ended > started
),
loads AS (
    SELECT store_id, midnight, moment, count(*) AS all_day,
        count(*) FILTER (started <= moment AND moment < ended) AS under_way
    FROM (SELECT DISTINCT store_id, midnight, greatest(started, midnight) AS moment FROM spans)
    JOIN spans USING (store_id, midnight)
    GROUP BY ALL
)
SELECT
    store_id,
    midnight::DATE AS report_date,
    max(all_day) AS delivery_count,
    max(under_way) AS peak_deliveries,
    first(moment ORDER BY -under_way, moment) AS peak_at
FROM loads
GROUP BY ALL
