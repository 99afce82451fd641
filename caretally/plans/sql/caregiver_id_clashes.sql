WITH fresh AS (
    SELECT profile_id, row_no, caregiver_id
    FROM {{cleaned_caregivers}}
    ANTI JOIN caregivers USING (profile_id)
    WHERE profile_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY profile_id ORDER BY export_date, row_no) = 1
)
SELECT fresh.*, holder.profile_id AS stored_profile_id, count(*) OVER (PARTITION BY caregiver_id) AS new_claims
FROM fresh
LEFT JOIN caregivers holder USING (caregiver_id)
WHERE caregiver_id IS NOT NULL
QUALIFY new_claims > 1 OR stored_profile_id IS NOT NULL
