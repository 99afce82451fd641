WITH latest AS (
    SELECT * EXCLUDE (row_no, export_date, invalid), row_no AS source_row_no
    FROM {{offered_carelogs}}
    WHERE NOT invalid AND trim(carelog_id, ' ') <> ''
        AND caregiver_id IN (SELECT caregiver_id FROM {{tolerantly_loaded_caregivers}})
    QUALIFY row_number() OVER (PARTITION BY carelog_id ORDER BY export_date DESC, row_no DESC) = 1
)
SELECT * FROM latest
UNION ALL BY NAME
SELECT * FROM carelogs ANTI JOIN latest USING (carelog_id)
