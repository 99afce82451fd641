-- Stored visits with short names, their lengths in microseconds, and their day, week and month.
SELECT *,
    clock_in_actual_datetime AS clock_in,
    clock_out_actual_datetime AS clock_out,
    epoch_us(clock_out_actual_datetime) - epoch_us(clock_in_actual_datetime) AS micros,
    epoch_us(end_datetime) - epoch_us(start_datetime) AS scheduled,
    epoch_us(clock_in_actual_datetime) - epoch_us(start_datetime) AS delay,
    start_datetime::DATE AS visit_day,
    date_trunc('week', start_datetime)::DATE AS week_start,
    date_trunc('month', start_datetime)::DATE AS visit_month
FROM carelogs
