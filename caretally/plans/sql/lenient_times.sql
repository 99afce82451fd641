-- The date fields of each exported record as the forgiving rules read them, by column name.
SELECT table_name, row_no, map(list(column_name), list(coalesce(utc_value, month_first))) AS t
FROM (
    SELECT *, if(
        regexp_full_match(raw_value, '\d\d/\d\d/\d{4}( ([01]\d|2[0-3]):[0-5]\d)?') AND raw_value NOT LIKE '%/0000%',
        try_strptime(raw_value, ['%m/%d/%Y', '%m/%d/%Y %H:%M']),
        NULL
    ) AS month_first
    FROM {{raw_times}}
)
GROUP BY 1, 2
