SELECT carelog_id, caregiver_id, week_start, running / 3.6e9 AS running_hours,
    (greatest(running, 40 * 3600000000) - greatest(running - micros, 40 * 3600000000)) / 3.6e9 AS overtime_hours
FROM (
    SELECT *, sum(micros) OVER (PARTITION BY caregiver_id, week_start ORDER BY start_datetime, carelog_id) AS running
    FROM {{timed_visits}}
    WHERE micros IS NOT NULL
)
WHERE overtime_hours <> 0
