WITH earliest AS (SELECT min(export_date) AS export_date FROM {{export_dates}}),
profiles AS (
    SELECT *, row_no = min(row_no) OVER (PARTITION BY profile_id) AS is_new
    FROM {{offered_caregivers}}
    SEMI JOIN earliest USING (export_date)
), visits AS (
    SELECT *, row_no = min(row_no) OVER (PARTITION BY carelog_id) AS is_new
    FROM {{offered_carelogs}}
    SEMI JOIN earliest USING (export_date)
), first_table AS (
    SELECT 'caregivers' AS table_name, count(*) AS rows_offered, count(*) FILTER (is_new) AS fresh,
        if(count(*) FILTER (invalid) > 0 OR count(DISTINCT caregiver_id) FILTER (is_new) < fresh, 'refused', 'loaded')
            AS outcome
    FROM profiles
), second_table AS (
    SELECT 'carelogs', count(*), count(*) FILTER (is_new), CASE
        WHEN (SELECT outcome FROM first_table) = 'refused' THEN 'skipped'
        WHEN bool_or(invalid OR is_new AND caregiver_id NOT IN (SELECT caregiver_id FROM profiles WHERE is_new))
            THEN 'refused'
        ELSE 'loaded'
    END
    FROM visits
)
SELECT unnest([1, 2]) AS run_no, table_name, rows_offered, outcome,
    unnest([if(outcome = 'loaded', fresh, 0), 0]) AS rows_inserted,
    if(outcome = 'loaded', fresh, 0) AS rows_stored
FROM (SELECT * FROM first_table UNION ALL SELECT * FROM second_table)
