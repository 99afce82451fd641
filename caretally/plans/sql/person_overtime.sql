SELECT person_id, week_start, count(*) AS working_profiles,
    sum(worked) / 3.6e9 AS weekly_hours,
    (sum(worked) - 40 * 3600000000) / 3.6e9 AS overtime_hours,
    max(excess) = 0 AS hidden
FROM {{caregiver_weeks}}
JOIN {{same_person_profiles}} USING (caregiver_id)
GROUP BY 1, 2
HAVING count(*) >= 2 AND sum(worked) > 40 * 3600000000
