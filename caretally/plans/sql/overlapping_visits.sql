WITH visits AS (SELECT carelog_id, caregiver_id, clock_in, clock_out FROM {{timed_visits}} WHERE micros > 0)
SELECT a.carelog_id, caregiver_id, count(*) AS overlapping_visits
FROM visits a
JOIN visits b USING (caregiver_id)
WHERE a.carelog_id <> b.carelog_id AND a.clock_in < b.clock_out AND b.clock_in < a.clock_out
GROUP BY ALL
