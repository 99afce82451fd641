WITH latest AS (
    SELECT * FROM {{cleaned_carelogs}}
    QUALIFY row_number() OVER (PARTITION BY carelog_id ORDER BY export_date DESC, row_no DESC) = 1
)
SELECT carelog_id, row_no, concat_ws(',',
    if(a.agency_id IS DISTINCT FROM b.agency_id, 'agency_id', NULL),
    if(a.caregiver_id IS DISTINCT FROM b.caregiver_id, 'caregiver_id', NULL),
    if(a.clock_in_actual_datetime IS DISTINCT FROM b.clock_in_actual_datetime, 'clock_in_actual_datetime', NULL),
    if(a.clock_in_method IS DISTINCT FROM b.clock_in_method, 'clock_in_method', NULL),
    if(a.clock_out_actual_datetime IS DISTINCT FROM b.clock_out_actual_datetime, 'clock_out_actual_datetime', NULL),
    if(a.clock_out_method IS DISTINCT FROM b.clock_out_method, 'clock_out_method', NULL),
    if(a.documentation IS DISTINCT FROM b.documentation, 'documentation', NULL),
    if(a.end_datetime IS DISTINCT FROM b.end_datetime, 'end_datetime', NULL),
    if(a.franchisor_id IS DISTINCT FROM b.franchisor_id, 'franchisor_id', NULL),
    if(a.general_comment_char_count IS DISTINCT FROM b.general_comment_char_count, 'general_comment_char_count', NULL),
    if(a.parent_id IS DISTINCT FROM b.parent_id, 'parent_id', NULL),
    if(a.split IS DISTINCT FROM b.split, 'split', NULL),
    if(a.start_datetime IS DISTINCT FROM b.start_datetime, 'start_datetime', NULL),
    if(a.status IS DISTINCT FROM b.status, 'status', NULL)
) AS changed_columns
FROM latest a
JOIN carelogs b USING (carelog_id)
WHERE changed_columns <> ''
