SELECT * EXCLUDE (row_no, export_date, invalid)
FROM {{offered_carelogs}}
SEMI JOIN caregivers USING (caregiver_id)
ANTI JOIN carelogs USING (carelog_id)
WHERE NOT invalid AND trim(carelog_id, ' ') <> ''
QUALIFY row_number() OVER (PARTITION BY carelog_id ORDER BY export_date, row_no) = 1
UNION ALL BY NAME
SELECT * FROM carelogs
