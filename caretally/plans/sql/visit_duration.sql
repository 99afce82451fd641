SELECT caregiver_id, caregiver_name, agency_id,
    count(*) AS total_visits,
    count(*) FILTER (micros > 0) AS valid_duration_visits,
    ((sum(micros) FILTER (micros > 0) + 300000 * valid_duration_visits) // (600000 * valid_duration_visits)) / 100
        AS avg_actual_duration_minutes,
    count(*) FILTER (micros IS NULL) AS missing_timestamps,
    count(*) FILTER (micros <= 0) AS inconsistent_timestamps
FROM {{known_visits}}
GROUP BY 1, 2, 3
HAVING max(micros) > 0
ORDER BY avg_actual_duration_minutes DESC, caregiver_id
