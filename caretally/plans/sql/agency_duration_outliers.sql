-- Percentiles are held as ten times their value, which makes them whole numbers.
WITH visits AS (SELECT * FROM {{known_visits}} WHERE micros > 0),
cutoffs AS (
    SELECT agency_id,
        v[top // 10 + 1] * (10 - top % 10) + coalesce(v[top // 10 + 2], 0) * (top % 10) AS low,
        v[9 * top // 10 + 1] * (10 - 9 * top % 10) + coalesce(v[9 * top // 10 + 2], 0) * (9 * top % 10) AS high
    FROM (SELECT agency_id, list(micros ORDER BY micros) AS v, count(*) - 1 AS top FROM visits GROUP BY ALL)
)
SELECT carelog_id, agency_id, micros / 6e7 AS duration_minutes,
    if(10 * micros < low, 'Significantly Shorter', 'Significantly Longer') AS duration_category,
    low / 6e8 AS p10_minutes, high / 6e8 AS p90_minutes
FROM visits
JOIN cutoffs USING (agency_id)
WHERE 10 * micros NOT BETWEEN low AND high
