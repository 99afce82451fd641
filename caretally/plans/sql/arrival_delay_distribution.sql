SELECT agency_id, visit_month, arrivals, on_time, slightly_late, late_arrivals,
    (v[top // 2 + 1] + v[(top + 1) // 2 + 1]) / 2 / 6e7 AS median_delay_minutes,
    (v[9 * top // 10 + 1] + (v[(9 * top + 9) // 10 + 1] - v[9 * top // 10 + 1]) * (9 * top % 10) / 10) / 6e7
        AS p90_delay_minutes
FROM (
    SELECT agency_id, visit_month, count(*) AS arrivals, count(*) - 1 AS top, list(delay ORDER BY delay) AS v,
        count(*) FILTER (delay <= 0) AS on_time,
        count(*) FILTER (delay > 0 AND delay <= 30 * 60000000) AS slightly_late,
        count(*) FILTER (delay > 30 * 60000000) AS late_arrivals
    FROM {{timed_visits}}
    WHERE clock_in IS NOT NULL
    GROUP BY ALL
)
