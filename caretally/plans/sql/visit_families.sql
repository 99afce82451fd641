-- Every visit that descends from a root, found from the roots downwards. Cycles are never reached.
WITH RECURSIVE family(carelog_id, link_status, root_id, depth) AS (
    SELECT carelog_id, if(parent_id IS NULL, 'ok', 'dangling'), carelog_id, 0
    FROM carelogs
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT carelog_id FROM carelogs)
    UNION ALL
    SELECT piece.carelog_id, link_status, root_id, depth + 1
    FROM family
    JOIN carelogs piece ON piece.parent_id = family.carelog_id
)
SELECT * FROM family
