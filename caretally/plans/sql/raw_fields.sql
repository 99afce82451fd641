-- One row per field of every exported record.
SELECT 'caregivers' AS table_name, *
FROM caregivers_raw UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (row_no, export_date))))
UNION ALL BY NAME
SELECT 'carelogs' AS table_name, *
FROM carelogs_raw UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (row_no, export_date))))
