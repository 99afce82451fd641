SELECT * EXCLUDE (row_no, export_date) FROM {{inserted_carelogs}}
UNION ALL BY NAME
SELECT * FROM carelogs
