-- levenshtein() counts bytes, so each pair's characters are first respelled with one byte each.
WITH named AS (
    SELECT profile_id, agency_id, birthday_date,
        string_split(lower(trim(first_name, ' ') || ' ' || trim(last_name, ' ')), '') AS letters
    FROM caregivers
    WHERE trim(first_name, ' ') <> '' AND trim(last_name, ' ') <> ''
), pairs AS (
    SELECT a.profile_id AS profile_id_a, b.profile_id AS profile_id_b, agency_id,
        a.letters AS x, b.letters AS y, list_distinct(a.letters || b.letters) AS alphabet
    FROM named a
    JOIN named b USING (agency_id, birthday_date)
    WHERE a.profile_id < b.profile_id AND abs(len(a.letters) - len(b.letters)) <= 2
)
SELECT * FROM (
    SELECT profile_id_a, profile_id_b, agency_id, levenshtein(
        array_to_string([chr(list_position(alphabet, letter)::INTEGER) FOR letter IN x], ''),
        array_to_string([chr(list_position(alphabet, letter)::INTEGER) FOR letter IN y], '')
    )::INTEGER AS name_distance
    FROM pairs
)
WHERE name_distance <= 2
