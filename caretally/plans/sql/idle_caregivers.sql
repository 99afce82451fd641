SELECT caregiver_id, agency_id, last_worked,
    ((SELECT max(start_datetime)::DATE FROM carelogs) - last_worked)::INTEGER AS idle_days
FROM caregivers
LEFT JOIN (
    SELECT caregiver_id, max(visit_day) AS last_worked FROM {{timed_visits}} WHERE clock_in IS NOT NULL GROUP BY ALL
) USING (caregiver_id)
WHERE status = 'active'
    AND (last_worked IS NULL OR last_worked + 28 <= (SELECT max(start_datetime)::DATE FROM carelogs))
