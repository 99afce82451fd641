SELECT caregiver_id, caregiver_name, agency_id,
    n AS total_visits,
    noted AS visits_with_documentation,
    ((20000 * noted + n) // (2 * n)) / 100 AS documentation_consistency_percent,
    ((200 * letters + n) // (2 * n)) / 100 AS avg_documentation_length,
    if(5 * noted >= 4 * n,
        if(letters >= 100 * n, 'Consistently Detailed', 'Consistent'),
        if(letters >= 100 * n, 'Detailed When Present', 'Needs Improvement')) AS documentation_quality_category
FROM (
    SELECT caregiver_id, caregiver_name, agency_id, count(*) AS n,
        count(*) FILTER (regexp_matches(documentation, '[^ ]')) AS noted,
        sum(coalesce(length(documentation), 0)) AS letters
    FROM {{known_visits}}
    GROUP BY ALL
)
ORDER BY 6 DESC, 7 DESC, caregiver_id
