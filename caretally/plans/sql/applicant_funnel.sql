SELECT agency_id,
    coalesce(nullif(nullif(lower(trim(applicant_status, ' ')), ''), 'none'), 'unknown') AS stage,
    count(*) AS profiles,
    count(*) FILTER (applicant) AS applicants,
    count(onboarding_date) AS onboarded,
    count(*) FILTER (caregiver_id IN (SELECT caregiver_id FROM carelogs WHERE clock_in_actual_datetime IS NOT NULL))
        AS worked,
    count(*) / sum(count(*)) OVER (PARTITION BY agency_id) AS share_of_agency
FROM caregivers
GROUP BY 1, 2
