-- Every date field, read part by part.
WITH parts AS (
    SELECT *, regexp_extract(
        raw_value,
        '^(\d{4}-\d\d-\d\d)(?:[T ](\d\d):(\d\d)(?::(\d\d)(?:\.(\d{1,9}))?)?(?:Z|([+-])(\d\d):(\d\d))?)?$',
        ['d', 'h', 'm', 's', 'f', 'sign', 'oh', 'om']
    ) AS p
    FROM {{raw_fields}}
    WHERE regexp_matches(column_name, '_date(time)?$')
), typed AS (
    SELECT *, if(
        p.d >= '0001' AND p.h < '24' AND p.m < '60' AND p.s < '60' AND p.om < '60' AND p.oh || p.om <= '1800',
        TRY_CAST(p.d AS DATE)::TIMESTAMP
            + to_seconds(3600 * ('0' || p.h)::INTEGER + 60 * ('0' || p.m)::INTEGER + ('0' || p.s)::INTEGER)
            + to_milliseconds(left(p.f || '000', 3)::INTEGER)
            - to_minutes(if(p.sign = '-', -1, 1) * (60 * ('0' || p.oh)::INTEGER + ('0' || p.om)::INTEGER)),
        NULL
    ) AS utc_value
    FROM parts
)
SELECT table_name, row_no, column_name, raw_value,
    CASE
        WHEN regexp_full_match(coalesce(raw_value, ''), 'None|[\t-\r\x{85}\p{Z}]*') THEN 'missing'
        WHEN utc_value IS NULL THEN 'invalid'
        ELSE 'valid'
    END AS outcome,
    utc_value
FROM typed
