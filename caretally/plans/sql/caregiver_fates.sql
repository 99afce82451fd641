-- The fate of each cleaned caregiver in a tolerant load. Each step only looks at rows that are still open.
WITH screened AS (
    SELECT *, CASE
        WHEN invalid THEN 'invalid'
        WHEN trim(profile_id, ' ') = '' OR trim(caregiver_id, ' ') = '' THEN 'blank_key'
        WHEN profile_id IN (SELECT profile_id FROM caregivers) THEN 'already_stored'
    END AS fate
    FROM {{offered_caregivers}}
), deduplicated AS (
    SELECT * REPLACE (coalesce(fate, if(
        row_number() OVER (PARTITION BY fate, profile_id ORDER BY export_date, row_no) > 1, 'duplicate', NULL
    )) AS fate)
    FROM screened
)
SELECT * REPLACE (coalesce(fate, if(
    caregiver_id IN (SELECT caregiver_id FROM caregivers)
        OR row_number() OVER (PARTITION BY fate, caregiver_id ORDER BY export_date, row_no) > 1,
    'id_clash',
    'inserted'
)) AS fate)
FROM deduplicated
