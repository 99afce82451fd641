SELECT file_id, record_no,
    field['franchisor_id'] AS franchisor_id,
    field['agency_id'] AS agency_id,
    field['subdomain'] AS subdomain,
    field['profile_id'] AS profile_id,
    field['caregiver_id'] AS caregiver_id,
    field['external_id'] AS external_id,
    field['first_name'] AS first_name,
    field['last_name'] AS last_name,
    field['email'] AS email,
    field['phone_number'] AS phone_number,
    field['gender'] AS gender,
    field['applicant'] AS applicant,
    field['birthday_date'] AS birthday_date,
    field['onboarding_date'] AS onboarding_date,
    field['location_name'] AS location_name,
    field['locations_id'] AS locations_id,
    field['applicant_status'] AS applicant_status,
    field['status'] AS status
FROM {{upload_records}}
WHERE kind = 'caregivers'
