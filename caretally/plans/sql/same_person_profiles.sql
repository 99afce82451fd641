WITH RECURSIVE contacts AS (
    SELECT * FROM (
        SELECT caregiver_id, lower(trim(email, ' ')) AS contact FROM caregivers WHERE contains(email, '@')
        UNION ALL
        SELECT caregiver_id, regexp_extract(regexp_replace(phone_number, '[^0-9]', '', 'g'), '.{10}$') FROM caregivers
    )
    WHERE contact <> ''
    QUALIFY count(*) OVER (PARTITION BY contact) <= 10
), links AS (
    SELECT a.caregiver_id AS one, b.caregiver_id AS other FROM contacts a JOIN contacts b USING (contact)
), reached(caregiver_id, other) AS (
    SELECT caregiver_id, caregiver_id FROM caregivers
    UNION
    SELECT caregiver_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT caregiver_id, person_id,
    count(*) OVER (PARTITION BY person_id) AS profiles,
    count(DISTINCT agency_id) OVER (PARTITION BY person_id) AS agencies
FROM (SELECT caregiver_id, min(other) AS person_id FROM reached GROUP BY ALL)
JOIN caregivers USING (caregiver_id)
