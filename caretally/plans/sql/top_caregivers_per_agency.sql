SELECT agency_id, visit_month, caregiver_id, caregiver_name, count(*) AS completed_visits,
    (rank() OVER (PARTITION BY agency_id, visit_month ORDER BY count(*) DESC))::INTEGER AS place
FROM {{known_visits}}
WHERE micros IS NOT NULL
GROUP BY 1, 2, 3, 4
QUALIFY place <= 3
