-- The exports whose visits load. Each turn asks whether the table would be sound with one more.
WITH RECURSIVE offered AS MATERIALIZED (
    SELECT v.*,
        v.caregiver_id IN (SELECT caregiver_id FROM caregivers) OR coalesce(c.export_date <= v.export_date, false)
            AS known
    FROM {{offered_carelogs}} v
    LEFT JOIN {{inserted_caregivers}} c USING (caregiver_id)
), exports AS MATERIALIZED (
    SELECT export_date, row_number() OVER (ORDER BY export_date) AS turn FROM {{loaded_caregiver_exports}}
), series(turn, loaded) AS (
    SELECT 0::BIGINT, []::DATE[]
    UNION ALL
    SELECT step.turn, if(
        EXISTS (SELECT 1 FROM offered o WHERE o.export_date = step.export_date AND invalid) OR EXISTS (
            SELECT 1
            FROM offered o
            ANTI JOIN carelogs USING (carelog_id)
            WHERE list_contains(step.tried, o.export_date)
            GROUP BY carelog_id
            HAVING NOT first(known ORDER BY o.export_date, row_no)
        ),
        step.loaded,
        step.tried
    )
    FROM (
        SELECT exports.*, loaded, list_append(loaded, export_date) AS tried
        FROM series JOIN exports ON exports.turn = series.turn + 1
    ) step
)
SELECT DISTINCT unnest(loaded) AS export_date FROM series
