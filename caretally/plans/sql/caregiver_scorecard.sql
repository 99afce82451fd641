SELECT caregiver_id, c.caregiver_name, c.agency_id, c.total_visits, completion_rate_percent,
    coalesce(reliability_issue_rate_percent, 0) AS reliability_issue_rate_percent,
    avg_actual_duration_minutes, documentation_quality_category,
    coalesce(total_overtime_hours, 0) AS total_overtime_hours
FROM {{visit_completion}} c
LEFT JOIN {{reliability_issues}} USING (caregiver_id)
LEFT JOIN {{visit_duration}} USING (caregiver_id)
LEFT JOIN {{documentation_grades}} USING (caregiver_id)
LEFT JOIN {{weekly_overtime}} USING (caregiver_id)
