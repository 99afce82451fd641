SELECT carelog_id, coalesce(link_status, 'cycle') AS link_status, root_id, depth
FROM carelogs
LEFT JOIN {{visit_families}} USING (carelog_id)
WHERE parent_id IS NOT NULL
