WITH times AS (SELECT row_no, t FROM {{lenient_times}} WHERE table_name = 'carelogs')
SELECT typed.* EXCLUDE (export_date, bad_integer, kept) REPLACE (
    if(typed.parent_id IN ('None', '0'), NULL, typed.parent_id) AS parent_id,
    t['start_datetime'] AS start_datetime,
    t['end_datetime'] AS end_datetime,
    t['clock_in_actual_datetime'] AS clock_in_actual_datetime,
    t['clock_out_actual_datetime'] AS clock_out_actual_datetime,
    CASE lower(sent.split) WHEN 'true' THEN true WHEN 'false' THEN false END AS split,
    nullif(typed.documentation, 'None') AS documentation
)
FROM {{typed_carelogs}} typed
JOIN carelogs_raw sent USING (row_no)
JOIN times USING (row_no)
WHERE t['start_datetime'] IS NOT NULL AND t['end_datetime'] IS NOT NULL
