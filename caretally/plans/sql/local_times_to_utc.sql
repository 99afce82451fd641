-- A local time takes the offset of the day before, unless only the offset of the day after fits it.
WITH offsets AS (
    SELECT *,
        timezone('UTC', timezone('America/New_York', utc_value - INTERVAL 1 DAY)) + INTERVAL 1 DAY AS by_earlier,
        timezone('UTC', timezone('America/New_York', utc_value + INTERVAL 1 DAY)) - INTERVAL 1 DAY AS by_later
    FROM {{raw_times}}
    WHERE table_name = 'carelogs'
), times AS (
    SELECT row_no, map(list(column_name), list(CASE
        WHEN NOT regexp_full_match(raw_value, '.{11}[\d:.]+') THEN utc_value
        WHEN timezone('America/New_York', timezone('UTC', by_earlier)) <> utc_value
            AND timezone('America/New_York', timezone('UTC', by_later)) = utc_value THEN by_later
        ELSE by_earlier
    END)) AS t
    FROM offsets
    GROUP BY 1
)
SELECT row_no, carelog_id, t['start_datetime'] AS start_datetime, t['end_datetime'] AS end_datetime,
    t['clock_in_actual_datetime'] AS clock_in_actual_datetime,
    t['clock_out_actual_datetime'] AS clock_out_actual_datetime
FROM {{cleaned_carelogs}}
JOIN times USING (row_no)
