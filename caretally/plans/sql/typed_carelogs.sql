-- All exported visits as typed rows, and whether cleaning keeps them.
WITH times AS (
    SELECT row_no, map(list(column_name), list(utc_value)) AS t, bool_and(outcome <> 'invalid') AS readable
    FROM {{raw_times}}
    WHERE table_name = 'carelogs'
    GROUP BY 1
), integers AS (
    SELECT row_no, map(list(column_name), list(number)) AS n, bool_or(number IS NULL) AS bad
    FROM {{raw_integers}}
    WHERE table_name = 'carelogs'
    GROUP BY 1
)
SELECT row_no, export_date, franchisor_id, agency_id, carelog_id, caregiver_id, nullif(parent_id, '') AS parent_id,
    t['start_datetime'] AS start_datetime,
    t['end_datetime'] AS end_datetime,
    t['clock_in_actual_datetime'] AS clock_in_actual_datetime,
    t['clock_out_actual_datetime'] AS clock_out_actual_datetime,
    n['clock_in_method'] AS clock_in_method,
    n['clock_out_method'] AS clock_out_method,
    n['status'] AS status,
    CASE split WHEN 'True' THEN true WHEN 'False' THEN false END AS split,
    nullif(documentation, '') AS documentation,
    n['general_comment_char_count'] AS general_comment_char_count,
    coalesce(bad, false) AS bad_integer,
    readable AND t['start_datetime'] IS NOT NULL AND t['end_datetime'] IS NOT NULL AS kept
FROM carelogs_raw
JOIN times USING (row_no)
LEFT JOIN integers USING (row_no)
