SELECT DISTINCT caregiver_id, visit_day,
    count(*) OVER recent AS visits_28d,
    (sum(issues) OVER recent)::BIGINT AS issues_28d,
    100 * (sum(issues) OVER recent) / count(*) OVER recent AS issue_rate_percent
FROM (
    SELECT *, if(clock_in IS NULL, 1, 0) + if(delay > 30 * 60000000, 1, 0) + if(status IN (0, -1), 1, 0) AS issues
    FROM {{timed_visits}}
)
WINDOW recent AS (PARTITION BY caregiver_id ORDER BY visit_day RANGE INTERVAL 27 DAYS PRECEDING)
