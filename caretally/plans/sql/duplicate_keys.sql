SELECT table_name, export_date, record_key, count(*) AS copies, min(row_no) AS winning_row_no,
    count(DISTINCT fields) AS versions
FROM (
    SELECT table_name, export_date, row_no, list(raw_value ORDER BY column_name) AS fields,
        max(raw_value) FILTER (column_name IN ('profile_id', 'carelog_id')) AS record_key
    FROM {{raw_fields}}
    ANTI JOIN {{dropped_rows}} USING (table_name, row_no)
    GROUP BY ALL
)
WHERE record_key IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(*) > 1
