-- Exported caregivers as typed rows, with their export_date.
WITH times AS (
    SELECT row_no, map(list(column_name), list(utc_value)) AS t
    FROM {{raw_times}}
    WHERE table_name = 'caregivers'
    GROUP BY 1
    HAVING bool_and(outcome <> 'invalid')
), integers AS (
    SELECT * FROM {{raw_integers}} WHERE table_name = 'caregivers'
)
SELECT row_no, export_date, franchisor_id, agency_id, nullif(subdomain, '') AS subdomain, profile_id, caregiver_id,
    nullif(external_id, '') AS external_id,
    nullif(first_name, '') AS first_name,
    nullif(last_name, '') AS last_name,
    nullif(email, '') AS email,
    nullif(phone_number, '') AS phone_number,
    nullif(gender, '') AS gender,
    CASE applicant WHEN 'True' THEN true WHEN 'False' THEN false END AS applicant,
    t['birthday_date']::DATE AS birthday_date,
    t['onboarding_date'] AS onboarding_date,
    nullif(nullif(location_name, ''), 'None') AS location_name,
    number AS locations_id,
    nullif(applicant_status, '') AS applicant_status,
    status,
    raw_value IS NOT NULL AND number IS NULL AS bad_integer
FROM caregivers_raw
JOIN times USING (row_no)
LEFT JOIN integers USING (row_no)
