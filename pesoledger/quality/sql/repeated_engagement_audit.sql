WITH march AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY id_profesional, cod_empresa, honorario, fin_asesoria, fecha_registro
        ) > 1 AS is_repeat
    FROM asesoria
    WHERE strftime(fin_asesoria, '%Y-%m') = '2024-03' AND id_profesional IS NOT NULL
)
SELECT id_profesional,
    count(*) FILTER (is_repeat) AS repeats,
    sum(honorario)::DECIMAL(28, 2) AS booked_fees,
    (sum(honorario) FILTER (NOT is_repeat))::DECIMAL(28, 2) AS distinct_fees,
    10 + 5 * (booked_fees >= 1000000)::INT AS booked_raise_pct,
    10 + 5 * (distinct_fees >= 1000000)::INT AS distinct_raise_pct
FROM march
GROUP BY id_profesional
HAVING repeats > 0
