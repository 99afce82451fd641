-- Each table gets one row of nulls, so that its constraints are listed even if it is empty.
WITH fields AS (
    SELECT 'caregivers' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM caregivers UNION ALL BY NAME SELECT NULL AS agency_id)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    WHERE column_name NOT IN ('applicant', 'birthday_date', 'onboarding_date', 'locations_id')
    UNION ALL
    SELECT 'carelogs', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM carelogs UNION ALL BY NAME SELECT NULL AS agency_id)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    WHERE regexp_matches(column_name, '_id$|^(start|end)_')
)
SELECT table_name, 'not_null' AS rule, column_name, count(*) - 1 - count(text) AS violations
FROM fields
WHERE regexp_matches(column_name, '^(franchisor|agency|profile|caregiver|carelog|start|end)_')
GROUP BY ALL
UNION ALL
SELECT table_name, 'length', column_name,
    count(*) FILTER (length(rtrim(text, ' ')) > if(column_name IN ('gender', 'status'), 50, 255))
FROM fields
WHERE column_name NOT LIKE '%datetime'
GROUP BY ALL
UNION ALL
SELECT table_name, 'unique', column_name, count(*) FILTER (copies > 1)
FROM (SELECT *, count(text) OVER (PARTITION BY table_name, column_name, text) AS copies FROM fields)
WHERE column_name IN ('profile_id', 'carelog_id') OR table_name = 'caregivers' AND column_name = 'caregiver_id'
GROUP BY ALL
UNION ALL
SELECT 'carelogs', 'known', 'caregiver_id', count(caregiver_id) FROM carelogs ANTI JOIN caregivers USING (caregiver_id)
