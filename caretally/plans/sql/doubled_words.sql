-- A note is cut into runs of letters and runs of anything else, so words lie two places apart.
WITH pieces AS (
    SELECT carelog_id, caregiver_id, unnest(runs) AS piece, generate_subscripts(runs, 1) AS place
    FROM (SELECT *, regexp_extract_all(documentation, '\p{L}+|\P{L}+') AS runs FROM carelogs)
), doubled AS (
    SELECT * FROM pieces
    WINDOW note AS (PARTITION BY carelog_id ORDER BY place)
    QUALIFY lower(piece) = lower(lead(piece, 2) OVER note)
        AND regexp_full_match(piece || lead(piece) OVER note, '\p{L}+[ \t\r\n]+')
)
SELECT lower(piece) AS word, count(DISTINCT carelog_id) AS visits, count(DISTINCT caregiver_id) AS caregiver_count
FROM doubled
GROUP BY ALL
