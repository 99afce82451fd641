WITH visits AS (
    SELECT *, max(clock_out) OVER (
        PARTITION BY caregiver_id ORDER BY clock_in ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS busy_until
    FROM {{timed_visits}}
    WHERE micros > 0
), labelled AS (
    SELECT *, max(clock_in) FILTER (busy_until IS NULL OR clock_in >= busy_until + INTERVAL 8 HOURS)
        OVER (PARTITION BY caregiver_id ORDER BY clock_in) AS stretch_start
    FROM visits
)
SELECT caregiver_id, stretch_start, max(clock_out) AS stretch_end, count(*) AS visits
FROM labelled
GROUP BY ALL
