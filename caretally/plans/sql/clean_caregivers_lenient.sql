WITH times AS (SELECT row_no, t FROM {{lenient_times}} WHERE table_name = 'caregivers'),
integers AS (SELECT row_no, number FROM {{raw_integers}} WHERE table_name = 'caregivers')
SELECT row_no, franchisor_id, agency_id,
    nullif(nullif(subdomain, ''), 'None') AS subdomain,
    profile_id, caregiver_id,
    nullif(nullif(COLUMNS('^(external_id|first_name|last_name|email|phone_number|gender)$'), ''), 'None'),
    CASE lower(applicant) WHEN 'true' THEN true WHEN 'false' THEN false END AS applicant,
    t['birthday_date']::DATE AS birthday_date,
    t['onboarding_date'] AS onboarding_date,
    nullif(nullif(location_name, ''), 'None') AS location_name,
    number AS locations_id,
    nullif(nullif(applicant_status, ''), 'None') AS applicant_status,
    status
FROM caregivers_raw
JOIN times USING (row_no)
LEFT JOIN integers USING (row_no)
