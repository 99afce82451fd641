-- Visits of known caregivers, with the caregiver's name and agency.
SELECT v.* EXCLUDE (agency_id), c.first_name || ' ' || c.last_name AS caregiver_name, c.agency_id
FROM {{timed_visits}} v
JOIN caregivers c USING (caregiver_id)
