SELECT if(visit_day < (SELECT max(start_datetime)::DATE - 90 FROM carelogs), 'archive', 'current') AS tier,
    visit_month, count(*) AS visits, min(start_datetime) AS first_start, max(start_datetime) AS last_start
FROM {{timed_visits}}
GROUP BY 1, 2
