SELECT table_name, row_no, column_name,
    CASE
        WHEN filled.raw_value IS NULL THEN 'missing'
        WHEN number IS NULL THEN 'invalid'
        WHEN regexp_matches(filled.raw_value, '^\D*\d+(\.0*)?[\t-\r\x{85}\p{Z}]*$') THEN 'valid'
        ELSE 'truncated'
    END AS outcome,
    number AS integer_value
FROM {{raw_fields}} sent
LEFT JOIN {{raw_integers}} filled USING (table_name, row_no, column_name)
WHERE column_name IN ('locations_id', 'clock_in_method', 'clock_out_method', 'general_comment_char_count')
    OR table_name = 'carelogs' AND column_name = 'status'
