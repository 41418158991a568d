WITH tiers AS (
    SELECT cod_empresa, nomempresa,
        count(*) FILTER (year(fin_asesoria) = 2023) AS earlier_count,
        count(*) FILTER (year(fin_asesoria) = 2024) AS later_count,
        CASE WHEN earlier_count > 5 THEN 'CLIENTE PREMIUM' WHEN earlier_count > 0 THEN 'CLIENTE' END
            AS earlier_tier,
        CASE WHEN later_count > 5 THEN 'CLIENTE PREMIUM' WHEN later_count > 0 THEN 'CLIENTE' END
            AS later_tier
    FROM empresa
    LEFT JOIN asesoria USING (cod_empresa)
    GROUP BY cod_empresa, nomempresa
)
SELECT * FROM tiers WHERE earlier_tier IS DISTINCT FROM later_tier
