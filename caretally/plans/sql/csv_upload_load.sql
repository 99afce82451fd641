-- The records stand in for the exports, as one export whose row_no holds the file and the position.
WITH caregivers_raw AS MATERIALIZED (
    SELECT [file_id, record_no] AS row_no, DATE '2000-01-01' AS export_date, * EXCLUDE (file_id, record_no)
    FROM {{csv_read_caregivers}}
), carelogs_raw AS MATERIALIZED (
    SELECT [file_id, record_no] AS row_no, DATE '2000-01-01' AS export_date, * EXCLUDE (file_id, record_no)
    FROM {{csv_read_carelogs}}
)
SELECT file_id, kind, verdict, count(fate) AS rows_read,
    count(*) FILTER (fate = 'inserted') AS rows_inserted,
    count(*) FILTER (fate IN ('already_stored', 'duplicate')) AS rows_skipped,
    count(*) FILTER (fate NOT IN ('inserted', 'already_stored', 'duplicate')) AS rows_quarantined
FROM {{csv_file_check}}
LEFT JOIN {{etl_run_with_quarantine}} ON row_no[1] = file_id
WHERE kind IN ('caregivers', 'carelogs')
GROUP BY ALL
