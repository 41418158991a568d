SELECT cod_empresa, nomempresa,
    count(*) AS engagements,
    list(fin_asesoria ORDER BY fin_asesoria NULLS LAST)[6] AS premium_since
FROM (SELECT DISTINCT * FROM asesoria)
JOIN empresa USING (cod_empresa)
GROUP BY cod_empresa, nomempresa
HAVING engagements > 5
