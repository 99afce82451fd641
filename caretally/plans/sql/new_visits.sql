-- The earliest cleaned row of every carelog_id that is not stored.
SELECT * EXCLUDE (bad_integer)
FROM {{cleaned_carelogs}}
ANTI JOIN carelogs USING (carelog_id)
WHERE carelog_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY carelog_id ORDER BY export_date, row_no) = 1
