-- The rows that a series of all-or-nothing loads adds to the visits.
SELECT * EXCLUDE (invalid)
FROM {{offered_carelogs}}
SEMI JOIN {{loaded_carelog_exports}} USING (export_date)
ANTI JOIN carelogs USING (carelog_id)
QUALIFY row_number() OVER (PARTITION BY carelog_id ORDER BY export_date, row_no) = 1
