-- Percentiles are held as ten times their value, which makes them whole numbers.
WITH sorted AS (
    SELECT list(micros::HUGEINT ORDER BY micros) AS v, count(*) - 1 AS top, sum(micros) AS total
    FROM {{timed_visits}}
    WHERE micros > 0
), cutoffs AS (
    SELECT
        v[top // 10 + 1] * (10 - top % 10) + coalesce(v[top // 10 + 2], 0) * (top % 10) AS low,
        v[9 * top // 10 + 1] * (10 - 9 * top % 10) + coalesce(v[9 * top // 10 + 2], 0) * (9 * top % 10) AS high,
        ((total + 300000 * (top + 1)) // nullif(600000 * (top + 1), 0)) / 100 AS mean
    FROM sorted
)
SELECT carelog_id, caregiver_name, agency_id,
    ((micros + 300000) // 600000) / 100 AS actual_duration_minutes,
    if(10 * micros < (SELECT low FROM cutoffs), 'Significantly Shorter', 'Significantly Longer') AS duration_category,
    start_datetime,
    (SELECT mean FROM cutoffs) AS system_avg_duration
FROM {{known_visits}}
WHERE micros > 0 AND 10 * micros NOT BETWEEN (SELECT low FROM cutoffs) AND (SELECT high FROM cutoffs)
ORDER BY actual_duration_minutes, carelog_id
