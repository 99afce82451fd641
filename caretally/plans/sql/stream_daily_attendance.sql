SELECT agency_id, visit_day, count(*) AS scheduled_visits, count(micros) AS completed_visits,
    count(*) - count(clock_in) AS missed_visits,
    count(*) FILTER (delay > 30 * 60000000) AS late_arrivals,
    count(*) FILTER (status IN (0, -1)) AS cancellations
FROM {{timed_visits}}
GROUP BY ALL
