SELECT carelog_id, row_no, export_date, caregiver_id, caregiver_arrives
FROM {{new_visits}}
ANTI JOIN caregivers USING (caregiver_id)
LEFT JOIN (
    SELECT caregiver_id, min(export_date) AS caregiver_arrives FROM {{cleaned_caregivers}} GROUP BY ALL
) USING (caregiver_id)
WHERE caregiver_id IS NOT NULL AND (caregiver_arrives IS NULL OR caregiver_arrives > export_date)
