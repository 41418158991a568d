WITH entries AS (
    SELECT numrut, entry.fecter_estcivil AS ended,
        if(ended <= TIMESTAMP '2025-06-15', NULL, entry.id_estcivil_est) AS current_status
    FROM (SELECT numrut, unnest(est_civil) AS entry FROM trabajador)
)
SELECT numrut,
    count(current_status) AS current_entries,
    count(DISTINCT current_status) AS current_statuses,
    max(ended) FILTER (ended <= TIMESTAMP '2025-06-15') AS last_ended
FROM trabajador
LEFT JOIN entries USING (numrut)
GROUP BY numrut
HAVING current_entries <> 1
