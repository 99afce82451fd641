SELECT 'caregivers' AS table_name, row_no, coalesce(fate, 'dropped') AS fate
FROM caregivers_raw
LEFT JOIN {{caregiver_fates}} USING (row_no)
UNION ALL
SELECT 'carelogs', row_no, coalesce(fate, 'dropped')
FROM carelogs_raw
LEFT JOIN {{carelog_fates}} USING (row_no)
