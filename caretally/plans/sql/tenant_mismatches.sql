SELECT carelog_id, caregiver_id,
    v.agency_id AS visit_agency_id, c.agency_id AS caregiver_agency_id,
    v.franchisor_id AS visit_franchisor_id, c.franchisor_id AS caregiver_franchisor_id,
    if(v.agency_id = c.agency_id, 'franchisor', if(v.franchisor_id = c.franchisor_id, 'agency', 'both')) AS mismatch
FROM carelogs v
JOIN caregivers c USING (caregiver_id)
WHERE v.agency_id <> c.agency_id OR v.franchisor_id <> c.franchisor_id
