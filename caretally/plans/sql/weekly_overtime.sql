SELECT caregiver_id, first_name || ' ' || last_name AS caregiver_name, agency_id,
    n AS total_weeks_worked,
    long_weeks AS weeks_with_overtime,
    ((20000 * long_weeks + n) // (2 * n)) / 100 AS overtime_frequency_percent,
    ((total + sign(total) * 18000000 * n) // (36000000 * n)) / 100 AS avg_weekly_hours,
    ((most + 18000000) // 36000000) / 100 AS max_weekly_hours,
    ((extra + 18000000) // 36000000) / 100 AS total_overtime_hours
FROM (
    SELECT caregiver_id, count(*) AS n, count(*) FILTER (excess > 0) AS long_weeks,
        sum(worked) AS total, max(worked) AS most, sum(excess) AS extra
    FROM {{caregiver_weeks}}
    GROUP BY ALL
)
JOIN caregivers USING (caregiver_id)
WHERE long_weeks > 0
ORDER BY 9 DESC, 6 DESC, caregiver_id
