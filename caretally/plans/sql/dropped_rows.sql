SELECT table_name, row_no, record_key, if(outcome = 'invalid', 'invalid_date', 'missing_schedule') AS reason,
    column_name, raw_value
FROM {{raw_times}}
JOIN (
    SELECT 'caregivers' AS table_name, row_no, profile_id AS record_key FROM caregivers_raw
    UNION ALL
    SELECT 'carelogs', row_no, carelog_id FROM carelogs_raw
) USING (table_name, row_no)
WHERE outcome = 'invalid' OR (outcome = 'missing' AND column_name IN ('start_datetime', 'end_datetime'))
QUALIFY row_number() OVER (PARTITION BY table_name, row_no ORDER BY outcome, list_position([
    'birthday_date', 'onboarding_date',
    'start_datetime', 'end_datetime', 'clock_in_actual_datetime', 'clock_out_actual_datetime'
], column_name)) = 1
