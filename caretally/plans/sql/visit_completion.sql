SELECT caregiver_id, caregiver_name, agency_id,
    count(micros) AS completed_visits,
    count(*) AS total_visits,
    ((20000 * count(micros) + count(*)) // (2 * count(*))) / 100 AS completion_rate_percent
FROM {{known_visits}}
GROUP BY ALL
ORDER BY completed_visits DESC, caregiver_id
