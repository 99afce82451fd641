-- The records of readable uploads, each as a map from header name to field.
WITH lines AS {{upload_lines}}
SELECT file_id, kind, body.record_no,
    map(header.fields, list_resize(body.fields, len(header.fields), '')) AS field
FROM (SELECT * FROM {{csv_file_check}} WHERE verdict = 'ok')
JOIN (SELECT * FROM lines WHERE record_no = 0) header USING (file_id)
JOIN (SELECT * FROM lines WHERE record_no > 0) body USING (file_id)
