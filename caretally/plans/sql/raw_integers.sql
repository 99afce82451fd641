-- Every integer field that is filled in. Its number is null if it is unreadable.
SELECT table_name, row_no, column_name, raw_value,
    TRY_CAST(regexp_extract(raw_value, '^[\t-\r\x{85}\p{Z}]*([+-]?\d+)', 1) AS INTEGER) AS number
FROM {{raw_fields}}
WHERE raw_value <> '' AND if(
    table_name = 'caregivers',
    column_name = 'locations_id' AND raw_value <> '0',
    column_name IN ('clock_in_method', 'clock_out_method', 'status', 'general_comment_char_count')
)
