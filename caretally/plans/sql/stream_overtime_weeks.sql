SELECT caregiver_id, week_start, visits, worked / 3.6e9 AS weekly_hours, excess / 3.6e9 AS overtime_hours
FROM {{caregiver_weeks}}
WHERE excess > 0
