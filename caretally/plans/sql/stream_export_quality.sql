SELECT sent.export_date, coalesce(sent.agency_id, '') AS agency_id, count(*) AS rows_read,
    count(*) - count(invalid) AS rows_dropped,
    count(*) FILTER (invalid) AS rows_invalid,
    count(*) FILTER (kept.start_datetime::DATE < sent.export_date - 14) AS rows_late,
    20 * count(*) FILTER (invalid IS NOT false) > count(*) AS alert
FROM carelogs_raw sent
LEFT JOIN {{offered_carelogs}} kept USING (row_no)
GROUP BY 1, 2
