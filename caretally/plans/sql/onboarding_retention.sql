WITH members AS (
    SELECT caregiver_id, date_trunc('month', onboarding_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY date_trunc('month', onboarding_date)) AS cohort_size
    FROM caregivers
    WHERE onboarding_date IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, visit_month)::INTEGER AS months_since, cohort_size,
    count(DISTINCT caregiver_id) AS working_caregivers,
    count(DISTINCT caregiver_id) / cohort_size AS retention_rate
FROM members
JOIN {{timed_visits}} USING (caregiver_id)
WHERE clock_in IS NOT NULL AND visit_month >= cohort_month
GROUP BY 1, 2, 3
