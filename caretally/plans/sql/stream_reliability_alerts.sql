SELECT carelog_id, issue, caregiver_id, caregiver_name, agency_id, start_datetime,
    if(issue = 'late', delay / 6e7, NULL) AS minutes_late
FROM (
    SELECT *, unnest([
        if(clock_in IS NULL, 'missed', NULL),
        if(delay > 30 * 60000000, 'late', NULL),
        if(status IN (0, -1), 'cancelled', NULL)
    ]) AS issue
    FROM {{known_visits}}
)
WHERE issue IS NOT NULL
