SELECT root_id, count(*) AS pieces, count(DISTINCT caregiver_id) AS caregiver_count, count(micros) AS completed_pieces,
    min(start_datetime) AS first_start, max(end_datetime) AS last_end, coalesce(sum(micros), 0) / 3.6e9 AS hours
FROM {{timed_visits}}
JOIN {{visit_families}} USING (carelog_id)
GROUP BY 1
HAVING count(*) >= 2
