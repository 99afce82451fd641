SELECT caregiver_id, agency_id, count(*) AS visits,
    sum(scheduled) / 3.6e9 AS scheduled_hours,
    sum(micros) / 3.6e9 AS actual_hours,
    count(*) FILTER (micros > scheduled) AS visits_over,
    sum(greatest(micros - scheduled, 0)) / 3.6e9 AS overrun_hours,
    sum(micros - scheduled) / 3.6e9 AS net_overrun_hours
FROM {{known_visits}}
WHERE micros > 0 AND scheduled > 0
GROUP BY ALL
