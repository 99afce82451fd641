WITH cleaned AS (
    SELECT 'caregivers' AS table_name, *
    FROM (SELECT row_no, COLUMNS(* EXCLUDE (row_no)) IS NULL FROM {{clean_caregivers}})
    UNPIVOT (is_null FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
    UNION ALL
    SELECT 'carelogs', *
    FROM (SELECT row_no, COLUMNS(* EXCLUDE (row_no)) IS NULL FROM {{clean_carelogs}})
    UNPIVOT (is_null FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
)
SELECT table_name, column_name, raw_value, count(*) AS records
FROM {{raw_fields}}
JOIN cleaned USING (table_name, row_no, column_name)
WHERE is_null AND raw_value IS NOT NULL
GROUP BY ALL
