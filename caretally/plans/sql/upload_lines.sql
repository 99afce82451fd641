-- The records of every upload that are not blank, as lists of fields. The header has record_no 0.
WITH tokens AS (
    SELECT file_id, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM (
        SELECT file_id, regexp_extract_all(
            regexp_replace(content, '^\x{FEFF}', '') || chr(10), '("([^"]|"")*"|[^,\r\n]*)[,\r\n]'
        ) AS found
        FROM csv_uploads
    )
), fields AS (
    SELECT file_id, place,
        count(*) FILTER (right(token, 1) <> ',') OVER (
            PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS line,
        if(token LIKE '"%', replace(token[2:-3], '""', '"'), token[:-2]) AS field
    FROM tokens
)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line) - 1 AS record_no,
    list(field ORDER BY place) AS fields
FROM fields
GROUP BY file_id, line
HAVING bool_or(regexp_matches(field, '[^\t-\r\x{85}\p{Z}]'))
