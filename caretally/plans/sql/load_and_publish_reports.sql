-- The inner names hide the stored tables, so that the reports read the loaded ones.
WITH final_caregivers AS MATERIALIZED {{load_caregivers}},
final_carelogs AS MATERIALIZED {{load_carelogs}}
SELECT * FROM (
    WITH caregivers AS (SELECT * FROM final_caregivers), carelogs AS (SELECT * FROM final_carelogs)
    SELECT 'visit_completion' AS report, count(*) AS row_count FROM {{visit_completion}}
    UNION ALL
    SELECT 'reliability_issues' AS report, count(*) AS row_count FROM {{reliability_issues}}
    UNION ALL
    SELECT 'visit_duration' AS report, count(*) AS row_count FROM {{visit_duration}}
    UNION ALL
    SELECT 'duration_outliers' AS report, count(*) AS row_count FROM {{duration_outliers}}
    UNION ALL
    SELECT 'documentation_grades' AS report, count(*) AS row_count FROM {{documentation_grades}}
    UNION ALL
    SELECT 'documentation_audit' AS report, count(*) AS row_count FROM {{documentation_audit}}
    UNION ALL
    SELECT 'weekly_overtime' AS report, count(*) AS row_count FROM {{weekly_overtime}}
    UNION ALL
    SELECT 'agency_overtime' AS report, count(*) AS row_count FROM {{agency_overtime}}
    UNION ALL
    SELECT 'schedule_profile' AS report, count(*) AS row_count FROM {{schedule_profile}}
)
