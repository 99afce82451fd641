-- The fate of each cleaned visit in a tolerant load.
WITH screened AS (
    SELECT *, CASE
        WHEN invalid THEN 'invalid'
        WHEN trim(carelog_id, ' ') = '' OR trim(caregiver_id, ' ') = '' THEN 'blank_key'
        WHEN carelog_id IN (SELECT carelog_id FROM carelogs) THEN 'already_stored'
    END AS fate
    FROM {{offered_carelogs}}
)
SELECT * REPLACE (coalesce(fate, CASE
    WHEN row_number() OVER (PARTITION BY fate, carelog_id ORDER BY export_date, row_no) > 1 THEN 'duplicate'
    WHEN caregiver_id IN (SELECT caregiver_id FROM {{tolerantly_loaded_caregivers}}) THEN 'inserted'
    ELSE 'orphan'
END) AS fate)
FROM screened
