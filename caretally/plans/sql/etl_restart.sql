SELECT table_name, agency_id, count(*) AS rows_stored, count(DISTINCT id) AS distinct_keys,
    count(*) FILTER (added) AS rows_added
FROM (
    SELECT 'caregivers' AS table_name, agency_id, profile_id AS id, false AS added FROM caregivers
    UNION ALL
    SELECT 'caregivers', agency_id, profile_id, true FROM {{inserted_caregivers}}
    UNION ALL
    SELECT 'carelogs', agency_id, carelog_id, false FROM carelogs
    UNION ALL
    SELECT 'carelogs', agency_id, carelog_id, true FROM {{inserted_carelogs}}
)
GROUP BY ALL
