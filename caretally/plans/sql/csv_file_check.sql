SELECT file_id, kind,
    CASE
        WHEN NOT regexp_full_match(
            regexp_replace(content, '^\x{FEFF}', '') || ',', '(("([^"]|"")*"|[^",\r\n][^,\r\n]*)?[,\r\n])*'
        ) THEN 'bad_quote'
        WHEN list_unique(header) < len(header) THEN 'duplicate_header'
        WHEN widest > len(header) THEN 'extra_fields'
        ELSE 'ok'
    END AS verdict,
    if(verdict = 'ok', coalesce(last_record, 0), NULL) AS records
FROM csv_uploads
LEFT JOIN (
    SELECT file_id, arg_min(fields, record_no) AS header, max(len(fields)) AS widest, max(record_no) AS last_record
    FROM {{upload_lines}}
    GROUP BY ALL
) USING (file_id)
