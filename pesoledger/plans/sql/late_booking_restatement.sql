WITH bookings AS (
    SELECT *, month(fin_asesoria) AS ended,
        coalesce(fecha_registro < TIMESTAMP '2024-05-01', false) AS early
    FROM asesoria
    WHERE strftime(fin_asesoria, '%Y-%m') IN ('2024-03', '2024-04')
), work AS (
    SELECT id_profesional AS numrut,
        count(*) FILTER (NOT early) AS late_rows,
        count(*) FILTER (ended = 3 AND early) AS march_rows_then,
        count(*) FILTER (ended = 3) AS march_rows_now,
        sum(honorario) FILTER (ended = 3 AND early) AS march_then,
        sum(honorario) FILTER (ended = 3) AS march_now,
        sum(honorario) FILTER (ended = 4 AND early) AS april_then,
        sum(honorario) FILTER (ended = 4) AS april_now
    FROM bookings
    GROUP BY id_profesional
), staff AS (
    SELECT numrut, sueldo_base::DECIMAL(30, 2) AS salary,
        cod_profesion IN (SELECT codigo FROM catalogo WHERE tabla = 'profesion')
            AND id_ciudad IN (SELECT codigo FROM catalogo WHERE tabla = 'comuna_ciudad') AS listed
    FROM trabajador
)
SELECT numrut,
    late_rows,
    if(listed, round(april_then), NULL)::BIGINT AS april_before,
    if(listed, round(april_now), NULL)::BIGINT AS april_after,
    CASE WHEN march_rows_then = 0 THEN salary
         WHEN march_then IS NOT NULL THEN round(salary * if(march_then < 1000000, 1.10, 1.15))
    END::DECIMAL(18, 2) AS stored_salary,
    CASE WHEN march_rows_now = 0 THEN salary
         WHEN march_now IS NOT NULL THEN round(salary * if(march_now < 1000000, 1.10, 1.15))
    END::DECIMAL(18, 2) AS due_salary
FROM staff
JOIN work USING (numrut)
WHERE late_rows > 0
