-- Microseconds worked, and those over 40 hours, per caregiver and week.
SELECT caregiver_id, week_start, count(*) AS visits,
    coalesce(sum(micros), 0) AS worked,
    greatest(coalesce(sum(micros), 0) - 40 * 3600000000, 0) AS excess
FROM {{timed_visits}}
GROUP BY ALL
