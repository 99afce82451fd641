-- The caregivers table after a tolerant load.
SELECT * EXCLUDE (row_no, export_date, invalid, fate) FROM {{caregiver_fates}} WHERE fate = 'inserted'
UNION ALL BY NAME
SELECT * FROM caregivers
