SELECT table_name, row_no, column_name,
    CASE
        WHEN coalesce(raw_value, '') = '' THEN 'missing'
        WHEN raw_value IN ('True', 'False') THEN 'valid'
        WHEN lower(raw_value) IN ('true', 'false') THEN 'wrong_case'
        ELSE 'invalid'
    END AS outcome,
    CASE raw_value WHEN 'True' THEN true WHEN 'False' THEN false END AS flag_value
FROM {{raw_fields}}
WHERE column_name IN ('applicant', 'split')
