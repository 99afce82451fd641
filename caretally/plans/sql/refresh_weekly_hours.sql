SELECT caregiver_id, date_trunc('week', start_datetime)::DATE AS week_start,
    count(*) AS visits, count(row_no) AS added_visits,
    coalesce(sum(epoch_us(clock_out_actual_datetime) - epoch_us(clock_in_actual_datetime)), 0) / 3.6e9 AS hours
FROM (SELECT * FROM {{new_visits}} UNION ALL BY NAME SELECT * FROM carelogs)
WHERE caregiver_id IS NOT NULL
GROUP BY ALL
