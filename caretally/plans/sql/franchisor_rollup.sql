SELECT ['agency', 'franchisor', NULL, 'all'][grouping(c.franchisor_id, c.agency_id) + 1] AS level,
    c.franchisor_id, c.agency_id,
    count(DISTINCT c.caregiver_id) AS profiles,
    count(DISTINCT v.caregiver_id) AS working_caregivers,
    count(carelog_id) AS visits,
    count(micros) AS completed_visits,
    coalesce(sum(micros), 0) / 3.6e9 AS hours
FROM caregivers c
LEFT JOIN {{timed_visits}} v ON v.caregiver_id = c.caregiver_id
GROUP BY ROLLUP (c.franchisor_id, c.agency_id)
