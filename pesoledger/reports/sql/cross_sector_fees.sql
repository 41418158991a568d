WITH counted AS (
    SELECT id_profesional, cod_sector, honorario FROM asesoria JOIN empresa USING (cod_empresa)
), sums AS (
    SELECT id_profesional,
        count(*) FILTER (cod_sector = 3) AS bank_count,
        count(*) FILTER (cod_sector = 4) AS retail_count,
        coalesce(sum(honorario) FILTER (cod_sector = 3), 0) AS bank,
        coalesce(sum(honorario) FILTER (cod_sector = 4), 0) AS retail,
        coalesce(sum(honorario) FILTER (cod_sector IN (3, 4)),
            if(count(*) > bank_count + retail_count, 0, NULL)) AS together
    FROM counted
    GROUP BY id_profesional
    HAVING count(DISTINCT cod_sector) FILTER (cod_sector IN (3, 4)) = 2
), printed AS (
    SELECT *,
        [if(abs(round(fees)) > 999999999, repeat('#', 12), format('{:,}', round(fees)::BIGINT))
         FOR fees IN [bank, retail, together]] AS texts
    FROM sums
)
SELECT id_profesional,
    array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN regexp_extract_all(
        concat(appaterno, ' ', apmaterno, ' ', nombre), '[\pL\pN]+|[^\pL\pN]+')], '') AS name,
    bank_count, texts[1] AS bank_fees,
    retail_count, texts[2] AS retail_fees,
    bank_count + retail_count AS total_count, texts[3] AS total_fees
FROM printed
JOIN trabajador ON numrut = id_profesional
ORDER BY id_profesional
