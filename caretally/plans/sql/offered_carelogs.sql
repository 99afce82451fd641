-- Cleaned visits with their text cut to its limits, and whether they break a column constraint.
SELECT * EXCLUDE (bad_integer) REPLACE (
    left(franchisor_id, 255) AS franchisor_id,
    left(agency_id, 255) AS agency_id,
    left(carelog_id, 255) AS carelog_id,
    left(caregiver_id, 255) AS caregiver_id,
    left(parent_id, 255) AS parent_id
), row_no IN (SELECT row_no FROM {{column_violations}} WHERE table_name = 'carelogs') AS invalid
FROM {{cleaned_carelogs}}
