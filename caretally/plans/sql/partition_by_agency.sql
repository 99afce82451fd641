SELECT agency_id, count(profile_id) AS profiles, count(carelog_id) AS visits,
    min(start_datetime) AS first_start, max(start_datetime) AS last_start
FROM (
    SELECT agency_id, profile_id FROM caregivers
    UNION ALL BY NAME
    SELECT agency_id, carelog_id, start_datetime FROM carelogs
)
GROUP BY ALL
