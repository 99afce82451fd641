SELECT * FROM (
    SELECT table_name, row_no, column_name, if(raw_value IS NULL, 'null', 'too_long') AS violation, raw_value
    FROM {{raw_fields}}
    WHERE raw_value IS NULL AND column_name IN ('franchisor_id', 'agency_id', 'caregiver_id', 'profile_id', 'carelog_id')
        OR length(rtrim(raw_value, ' ')) > CASE
            WHEN table_name = 'caregivers' AND column_name IN ('gender', 'status') THEN 50
            WHEN column_name IN (
                'franchisor_id', 'agency_id', 'subdomain', 'profile_id', 'caregiver_id', 'external_id', 'first_name',
                'last_name', 'email', 'phone_number', 'location_name', 'applicant_status', 'carelog_id', 'parent_id'
            ) THEN 255
        END
    UNION ALL
    SELECT table_name, row_no, column_name, 'bad_integer', raw_value FROM {{raw_integers}} WHERE number IS NULL
)
ANTI JOIN {{dropped_rows}} USING (table_name, row_no)
