WITH sums AS (
    SELECT nullif(nomempresa, '') AS company, count(*) AS engagements, count(honorario) AS priced,
        (sum(honorario) * 100)::HUGEINT AS cents
    FROM empresa
    JOIN asesoria USING (cod_empresa)
    GROUP BY company
)
SELECT company AS nomempresa, engagements,
    (sign(cents) * ((abs(cents) + 50 * priced) // (100 * priced)))::BIGINT AS mean_fee,
    if(engagements > 5, 'CLIENTE PREMIUM', 'CLIENTE') AS tier,
    if(engagements > 5, '1 ASESORIA GRATIS', '1 ASESORIA 30% DESCUENTO') AS offer
FROM sums
ORDER BY company NULLS LAST
