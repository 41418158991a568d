SELECT year(fin_asesoria)::INT AS end_year, cod_sector,
    count(*) AS engagements,
    count(DISTINCT id_profesional) AS professionals,
    count(DISTINCT cod_empresa) AS companies,
    coalesce(sum(honorario), 0)::DECIMAL(28, 2) AS fees,
    fees::DOUBLE / nullif(sum(fees) OVER (PARTITION BY end_year), 0)::DOUBLE AS fee_share
FROM asesoria
JOIN empresa USING (cod_empresa)
WHERE fin_asesoria IS NOT NULL
GROUP BY end_year, cod_sector
