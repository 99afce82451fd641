-- The time between two neighbouring clock events is worked if any visit is open during it.
WITH events AS (
    SELECT caregiver_id, unnest([clock_in, clock_out]) AS moment, unnest([1, -1]) AS step
    FROM {{timed_visits}}
    WHERE micros > 0
), worked AS (
    SELECT caregiver_id, moment, lead(moment) OVER timeline AS until
    FROM events
    WINDOW timeline AS (PARTITION BY caregiver_id ORDER BY moment)
    QUALIFY sum(step) OVER timeline > 0
), weeks AS (
    SELECT caregiver_id, monday::DATE AS week_start,
        sum(epoch_us(least(until, monday + INTERVAL 7 DAYS)) - epoch_us(greatest(moment, monday))) AS micros
    FROM (
        SELECT *, unnest(range(date_trunc('week', moment)::TIMESTAMP, until, INTERVAL 7 DAYS)) AS monday FROM worked
    )
    GROUP BY ALL
)
SELECT caregiver_id, week_start, micros / 3.6e9 AS worked_hours,
    least(micros, 40 * 3600000000) / 3.6e9 AS regular_hours,
    greatest(micros - 40 * 3600000000, 0) / 3.6e9 AS overtime_hours
FROM weeks
WHERE micros > 0
