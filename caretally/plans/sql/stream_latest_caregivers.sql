WITH latest AS (
    SELECT * EXCLUDE (row_no, export_date, invalid), export_date AS last_export
    FROM {{offered_caregivers}}
    WHERE NOT invalid AND trim(profile_id, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY profile_id ORDER BY export_date DESC, row_no DESC) = 1
)
SELECT * FROM latest
UNION ALL BY NAME
SELECT * FROM caregivers ANTI JOIN latest USING (profile_id)
