SELECT caregiver_id, agency_id, extra / 3.6e9 AS overtime_hours,
    extra / sum(extra) OVER (PARTITION BY agency_id) AS share_of_agency,
    rank() OVER (ORDER BY extra DESC) AS place,
    sum(extra) OVER (ORDER BY extra DESC) / sum(extra) OVER () AS cumulative_share
FROM (SELECT caregiver_id, sum(excess) AS extra FROM {{caregiver_weeks}} GROUP BY ALL)
JOIN caregivers USING (caregiver_id)
WHERE extra > 0
