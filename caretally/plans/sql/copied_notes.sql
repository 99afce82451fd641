SELECT caregiver_id, note, count(*) AS visits, count(DISTINCT start_datetime::DATE) AS days_used,
    min(start_datetime) AS first_start, max(start_datetime) AS last_start
FROM (SELECT *, lower(trim(regexp_replace(documentation, '[ \t\r\n]+', ' ', 'g'), ' ')) AS note FROM carelogs)
WHERE length(note) >= 10
GROUP BY 1, 2
HAVING days_used >= 3
