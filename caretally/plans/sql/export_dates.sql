-- The exports, numbered from 1 in date order.
SELECT export_date, row_number() OVER (ORDER BY export_date) AS turn
FROM (SELECT export_date FROM caregivers_raw UNION SELECT export_date FROM carelogs_raw)
