SELECT * EXCLUDE (row_no, export_date) FROM {{inserted_caregivers}}
UNION ALL BY NAME
SELECT * FROM caregivers
