WITH records AS (
    SELECT 'caregivers' AS table_name, profile_id AS record_key, franchisor_id,
        [franchisor_id, agency_id, subdomain, profile_id, caregiver_id, external_id, first_name, last_name, email,
            phone_number, gender, CASE applicant WHEN true THEN 'True' WHEN false THEN 'False' END,
            birthday_date::VARCHAR, strftime(onboarding_date, '%Y-%m-%dT%H:%M:%S.%gZ'), location_name,
            locations_id::VARCHAR, applicant_status, status] AS fields
    FROM caregivers
    UNION ALL
    SELECT 'carelogs', carelog_id, c.franchisor_id,
        [v.franchisor_id, v.agency_id, carelog_id, caregiver_id, parent_id]
        || [strftime(moment, '%Y-%m-%dT%H:%M:%S.%gZ')
            FOR moment IN [start_datetime, end_datetime, clock_in_actual_datetime, clock_out_actual_datetime]]
        || [clock_in_method::VARCHAR, clock_out_method::VARCHAR, v.status::VARCHAR,
            CASE split WHEN true THEN 'True' WHEN false THEN 'False' END, documentation,
            general_comment_char_count::VARCHAR]
    FROM carelogs v JOIN caregivers c USING (caregiver_id)
)
SELECT table_name, record_key, franchisor_id,
    array_to_string([coalesce(field, '') FOR field IN fields], '|') AS field_values
FROM records
WHERE regexp_matches(array_to_string(fields, ''), '[^\s\pZ\x0B\x85]')
