WITH pieces AS (
    SELECT *, unnest(range(clock_in::DATE::TIMESTAMP, clock_out, INTERVAL 1 DAY)) AS midnight
    FROM {{timed_visits}}
    WHERE micros > 0
), events AS (
    SELECT agency_id, midnight::DATE AS visit_day, unnest([1, -1]) AS step,
        unnest([greatest(clock_in, midnight), least(clock_out, midnight + INTERVAL 1 DAY)]) AS moment
    FROM pieces
), levels AS (
    SELECT *, sum(step) OVER (PARTITION BY agency_id, visit_day ORDER BY moment) AS under_way FROM events
)
SELECT agency_id, visit_day, max(under_way)::BIGINT AS peak_visits,
    first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM levels
GROUP BY ALL
