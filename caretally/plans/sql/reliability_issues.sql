SELECT *,
    missed_visits + late_arrivals + cancellations AS total_reliability_issues,
    ((20000 * total_reliability_issues + total_scheduled_visits) // (2 * total_scheduled_visits)) / 100
        AS reliability_issue_rate_percent
FROM (
    SELECT caregiver_id, caregiver_name, agency_id,
        count(*) AS total_scheduled_visits,
        count(*) FILTER (clock_in IS NULL) AS missed_visits,
        count(*) FILTER (delay > 30 * 60000000) AS late_arrivals,
        count(*) FILTER (status IN (0, -1)) AS cancellations
    FROM {{known_visits}}
    GROUP BY ALL
)
WHERE total_reliability_issues > 0
ORDER BY total_reliability_issues DESC, reliability_issue_rate_percent DESC, caregiver_id
