WITH advised AS (
    SELECT nullif(nomempresa, '') AS company, cod_empresa,
        count(*) OVER (PARTITION BY cod_empresa) AS own
    FROM empresa
    JOIN asesoria USING (cod_empresa)
)
SELECT company AS nomempresa,
    count(DISTINCT cod_empresa) AS companies,
    count(*) AS engagements,
    max(own) AS most_of_one,
    engagements > 5 AND most_of_one <= 5 AS premium_by_merger
FROM advised
GROUP BY company
HAVING companies > 1
