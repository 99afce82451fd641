SELECT * FROM (
    SELECT carelog_id, unnest([
        if(scheduled <= 0, 'schedule_not_positive', NULL),
        if(clock_in IS NOT NULL AND clock_out IS NULL, 'no_clock_out', NULL),
        if(clock_in IS NULL AND clock_out IS NOT NULL, 'no_clock_in', NULL),
        if(micros <= 0, 'duration_not_positive', NULL),
        if(clock_in > end_datetime, 'clock_in_after_end', NULL),
        if(clock_out > end_datetime + INTERVAL 12 HOURS, 'clock_left_running', NULL)
    ]) AS finding, caregiver_id, agency_id
    FROM {{timed_visits}}
)
WHERE finding IS NOT NULL
