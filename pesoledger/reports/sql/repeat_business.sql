WITH earlier AS (
    SELECT DISTINCT id_profesional, cod_empresa
    FROM asesoria
    WHERE year(fin_asesoria) = 2023 AND id_profesional IS NOT NULL AND cod_empresa IS NOT NULL
), later AS (
    SELECT * FROM asesoria WHERE year(fin_asesoria) = 2024
)
SELECT id_profesional,
    count(DISTINCT earlier.cod_empresa) AS earlier_companies,
    count(DISTINCT later.cod_empresa) AS retained_companies,
    coalesce(sum(honorario), 0)::DECIMAL(28, 2) AS retained_fees
FROM earlier
LEFT JOIN later USING (id_profesional, cod_empresa)
GROUP BY id_profesional
