SELECT row_no, carelog_id, caregiver_id, export_date,
    CASE
        WHEN arrived <= export_date + 14 THEN 'released'
        WHEN export_date + 14 <= (SELECT max(export_date) FROM {{export_dates}}) THEN 'expired'
        ELSE 'waiting'
    END AS outcome,
    if(arrived <= export_date + 14, greatest(arrived, export_date), NULL) AS released_on
FROM {{cleaned_carelogs}}
ANTI JOIN caregivers USING (caregiver_id)
LEFT JOIN (
    SELECT caregiver_id, min(export_date) AS arrived FROM {{cleaned_caregivers}} GROUP BY ALL
) USING (caregiver_id)
WHERE caregiver_id IS NOT NULL
