WITH weeks AS (
    SELECT *, lag(week_start) OVER (PARTITION BY caregiver_id ORDER BY week_start) AS previous
    FROM {{caregiver_weeks}}
    WHERE excess > 0
), streaks AS (
    SELECT *, max(week_start) FILTER (previous IS DISTINCT FROM week_start - 7)
        OVER (PARTITION BY caregiver_id ORDER BY week_start) AS first_week
    FROM weeks
)
SELECT caregiver_id, first_week, max(week_start) AS last_week, count(*) AS weeks, sum(excess) / 3.6e9 AS overtime_hours
FROM streaks
GROUP BY 1, 2
HAVING count(*) >= 3
