WITH sent AS (
    SELECT export_date, coalesce(agency_id, '') AS agency_id, [status, clock_in_method, hour(start_datetime)] AS codes
    FROM {{cleaned_carelogs}} WHERE carelog_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY export_date, carelog_id ORDER BY row_no) = 1
), stored AS (
    SELECT export_date, agency_id, [status, clock_in_method, hour(start_datetime)] AS codes,
        start_datetime::DATE >= (SELECT max(start_datetime)::DATE - 13 FROM carelogs) AS is_recent
    FROM carelogs, (SELECT DISTINCT export_date FROM carelogs_raw)
), counts AS (
    SELECT export_date, agency_id, nth, codes[nth] AS code, count(*) FILTER (is_recent IS NULL) AS new,
        count(is_recent) AS old, count(*) FILTER (is_recent) AS recent
    FROM (FROM sent UNION ALL BY NAME FROM stored), range(1, 4) measures(nth)
    GROUP BY ALL
), gaps AS (
    SELECT *, abs(new * sum(old) OVER measure - old * sum(new) OVER measure) AS gap
    FROM counts WINDOW measure AS (PARTITION BY export_date, agency_id, nth)
), shifts AS (
    SELECT export_date, agency_id, nth, sum(new)::BIGINT AS visits, sum(recent)::BIGINT AS usual_visits,
        sum(gap) / nullif(2 * sum(new) * sum(old), 0) AS shift
    FROM gaps GROUP BY ALL
)
SELECT export_date, agency_id, visits, usual_visits,
    CASE WHEN visits = 0 AND usual_visits > 0 THEN 'silent' WHEN visits < usual_visits / 2 THEN 'low'
        WHEN visits > usual_visits * 2 THEN 'high' ELSE 'normal' END AS volume,
    max(shift) FILTER (nth = 1) AS status_shift, max(shift) FILTER (nth = 2) AS method_shift,
    max(shift) FILTER (nth = 3) AS hour_shift
FROM shifts GROUP BY ALL
