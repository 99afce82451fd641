-- The rows that a series of all-or-nothing loads adds to the caregivers.
SELECT * EXCLUDE (invalid)
FROM {{offered_caregivers}}
SEMI JOIN {{loaded_caregiver_exports}} USING (export_date)
ANTI JOIN caregivers USING (profile_id)
QUALIFY row_number() OVER (PARTITION BY profile_id ORDER BY export_date, row_no) = 1
