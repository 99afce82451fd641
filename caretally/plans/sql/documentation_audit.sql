WITH counts AS (
    SELECT count(*) AS n,
        count(*) FILTER (trimmed = 0) AS "Empty or Missing Documentation",
        count(*) FILTER (trimmed BETWEEN 1 AND 9) AS "Unusually Short Documentation (<10 characters)",
        count(*) FILTER (length(note) > 1000) AS "Unusually Long Documentation (>1000 characters)",
        count(*) FILTER (regexp_matches(note, 'performed performed|completed completed|provided provided'))
            AS "Suspicious Repetitive Patterns",
        count(*) FILTER (regexp_matches(note, '[<&]')) AS "Contains HTML or Special Characters"
    FROM (SELECT coalesce(documentation, '') AS note, length(trim(note, ' ')) AS trimmed FROM carelogs)
)
SELECT data_quality_issue, occurrences,
    ((20000 * occurrences + n) // nullif(2 * n, 0)) / 100 AS percentage_of_total_visits
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (n)) INTO NAME data_quality_issue VALUE occurrences)
ORDER BY occurrences DESC, data_quality_issue
