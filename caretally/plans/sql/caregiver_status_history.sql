WITH states AS (
    SELECT *, [agency_id, status, applicant_status] AS state
    FROM {{cleaned_caregivers}}
    WHERE profile_id <> ''
    QUALIFY row_number() OVER (PARTITION BY profile_id, export_date ORDER BY row_no) = 1
), versions AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY profile_id ORDER BY export_date)
)
SELECT profile_id, export_date AS valid_from,
    lead(export_date) OVER (PARTITION BY profile_id ORDER BY export_date) AS valid_to,
    agency_id, status, applicant_status
FROM versions
