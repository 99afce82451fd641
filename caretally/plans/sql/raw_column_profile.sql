SELECT table_name, export_date, column_name, count(*) AS total_rows,
    count(*) - count(raw_value) AS null_values,
    count(*) FILTER (raw_value = '') AS empty_values,
    count(*) FILTER (regexp_full_match(raw_value, '[\t-\r\x{85}\p{Z}]+')) AS blank_values,
    count(*) FILTER (raw_value = 'None') AS none_values,
    count(DISTINCT raw_value) AS distinct_values,
    max(length(raw_value))::INTEGER AS max_length
FROM {{raw_fields}}
GROUP BY ALL
