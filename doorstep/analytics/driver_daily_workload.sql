-- A stretch opens at a start that no earlier interval reaches, and closes at the next end that no
-- interval carries on from.
WITH history AS (SELECT *, assigned_at::DATE AS work_date FROM norm_delivery_history),
spans AS (
    SELECT DISTINCT driver_id, work_date, epoch_us(assigned_at) AS a, epoch_us(removed_at) AS b
    FROM history WHERE removed_at > assigned_at
),
edges AS (
    SELECT
        driver_id, work_date, s.a, s.b,
        NOT bool_or(o.a < s.a AND o.b >= s.a) AS opens,
        NOT bool_or(o.a <= s.b AND o.b > s.b) AS closes
    FROM spans AS s JOIN spans AS o USING (driver_id, work_date)
    GROUP BY ALL
),
stretches AS (
    SELECT driver_id, work_date, min(e.b) - s.a AS micros
    FROM edges AS s JOIN edges AS e USING (driver_id, work_date)
    WHERE s.opens AND e.closes AND e.b > s.a
    GROUP BY driver_id, work_date, s.a
)
SELECT
    days.*,
    count(micros) AS stretch_count,
    coalesce(sum(micros), 0) / 1e6 AS busy_seconds,
    coalesce(max(micros), 0) / 1e6 AS longest_stretch_seconds
FROM (
    SELECT
        driver_id,
        work_date,
        count(DISTINCT order_id) AS orders_assigned,
        count(DISTINCT order_id) FILTER (is_final_driver) AS orders_finished
    FROM history GROUP BY ALL
) AS days
LEFT JOIN stretches USING (driver_id, work_date)
GROUP BY ALL
