SELECT agency_id, clock_in_method, clock_out_method, count(*) AS visits,
    count(*) / sum(count(*)) OVER (PARTITION BY agency_id) AS share_of_agency,
    count(*) FILTER (delay = 0 AND micros = scheduled) AS exactly_on_schedule,
    count(*) FILTER (micros <= 0) AS inconsistent_visits
FROM {{timed_visits}}
WHERE micros IS NOT NULL
GROUP BY 1, 2, 3
