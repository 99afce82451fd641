-- Cleaned caregivers with their text cut to its limits, and whether they break a column constraint.
SELECT * EXCLUDE (bad_integer) REPLACE (
    left(franchisor_id, 255) AS franchisor_id,
    left(agency_id, 255) AS agency_id,
    left(subdomain, 255) AS subdomain,
    left(profile_id, 255) AS profile_id,
    left(caregiver_id, 255) AS caregiver_id,
    left(external_id, 255) AS external_id,
    left(first_name, 255) AS first_name,
    left(last_name, 255) AS last_name,
    left(email, 255) AS email,
    left(phone_number, 255) AS phone_number,
    left(gender, 50) AS gender,
    left(location_name, 255) AS location_name,
    left(applicant_status, 255) AS applicant_status,
    left(status, 50) AS status
), row_no IN (SELECT row_no FROM {{column_violations}} WHERE table_name = 'caregivers') AS invalid
FROM {{cleaned_caregivers}}
