WITH visits AS {{known_visits}},
agencies AS (
    SELECT agency_id, count(DISTINCT caregiver_id) AS staff, coalesce(sum(micros), 0) AS total, count(*) AS n
    FROM visits
    GROUP BY ALL
), weeks AS (
    SELECT agency_id, week_start, sum(micros) AS worked FROM visits GROUP BY ALL
)
SELECT agency_id,
    staff AS total_caregivers,
    ((total + sign(total) * 18000000) // 36000000) / 100 AS total_hours_worked,
    n AS total_visits,
    ((total + sign(total) * 18000000 * staff) // (36000000 * staff)) / 100 AS avg_hours_per_caregiver,
    (SELECT count(*) FROM weeks w WHERE w.agency_id = a.agency_id AND worked > 40 * 3600000000 * staff)
        AS weeks_with_agency_overtime
FROM agencies a
ORDER BY 5 DESC, agency_id
