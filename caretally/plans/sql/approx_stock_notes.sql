SELECT note, count(*) AS estimated_visits
FROM (SELECT trim(documentation, ' ') AS note FROM carelogs)
WHERE note <> ''
GROUP BY 1
QUALIFY 500 * count(*) >= sum(count(*)) OVER ()
