SELECT dayname(start_datetime) AS day_of_week,
    coalesce(label, 'Night/Early (23-5)') AS time_period,
    count(*) AS total_visits,
    ((sum(micros) + sign(sum(micros)) * 18000000 * count(*)) // (36000000 * count(*))) / 100
        AS avg_visit_duration_hours,
    count(*) FILTER (micros > 8 * 3600000000) AS long_visits_over_8hrs
FROM {{known_visits}}
LEFT JOIN (VALUES ('Morning (6-11)', 6, 11), ('Afternoon (12-17)', 12, 17), ('Evening (18-22)', 18, 22))
    periods(label, earliest, latest) ON hour(start_datetime) BETWEEN earliest AND latest
WHERE micros IS NOT NULL
GROUP BY 1, 2
ORDER BY 1, 2
