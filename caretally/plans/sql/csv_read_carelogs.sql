SELECT file_id, record_no,
    field['franchisor_id'] AS franchisor_id,
    field['agency_id'] AS agency_id,
    field['carelog_id'] AS carelog_id,
    field['caregiver_id'] AS caregiver_id,
    field['parent_id'] AS parent_id,
    field['start_datetime'] AS start_datetime,
    field['end_datetime'] AS end_datetime,
    field['clock_in_actual_datetime'] AS clock_in_actual_datetime,
    field['clock_out_actual_datetime'] AS clock_out_actual_datetime,
    field['clock_in_method'] AS clock_in_method,
    field['clock_out_method'] AS clock_out_method,
    field['status'] AS status,
    field['split'] AS split,
    field['documentation'] AS documentation,
    field['general_comment_char_count'] AS general_comment_char_count
FROM {{upload_records}}
WHERE kind = 'carelogs'
