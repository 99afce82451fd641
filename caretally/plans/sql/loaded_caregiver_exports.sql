-- The exports whose caregivers load. Each turn asks whether the table would be sound with one more.
WITH RECURSIVE offered AS MATERIALIZED {{offered_caregivers}},
exports AS MATERIALIZED {{export_dates}},
series(turn, loaded) AS (
    SELECT 0::BIGINT, []::DATE[]
    UNION ALL
    SELECT step.turn, if(
        EXISTS (SELECT 1 FROM offered o WHERE o.export_date = step.export_date AND invalid) OR (
            SELECT count(*) > count(DISTINCT id) OR count(holder.caregiver_id) > 0
            FROM (
                SELECT first(o.caregiver_id ORDER BY o.export_date, row_no) AS id
                FROM offered o
                ANTI JOIN caregivers USING (profile_id)
                WHERE list_contains(step.tried, o.export_date)
                GROUP BY profile_id
            )
            LEFT JOIN caregivers holder ON holder.caregiver_id = id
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
