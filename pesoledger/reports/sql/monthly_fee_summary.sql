WITH fees AS (
    SELECT id_profesional, count(*) AS engagements, count(honorario) AS priced,
        sum(honorario) AS total, min(honorario) AS lowest, max(honorario) AS highest
    FROM asesoria
    WHERE strftime(fin_asesoria, '%Y-%m') = '2024-04'
    GROUP BY id_profesional
)
SELECT id_profesional,
    array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN regexp_extract_all(
        concat(appaterno, ' ', apmaterno, ' ', nombre), '[\pL\pN]+|[^\pL\pN]+')], '') AS name,
    trade.descripcion AS profession,
    town.descripcion AS district,
    engagements,
    round(total)::BIGINT AS total_fee,
    (sign(total) * (((abs(total) * 100)::HUGEINT + 50 * priced) // (100 * priced)))::BIGINT
        AS mean_fee,
    round(lowest)::BIGINT AS min_fee,
    round(highest)::BIGINT AS max_fee
FROM fees
JOIN trabajador ON numrut = id_profesional
JOIN catalogo AS trade ON trade.tabla = 'profesion' AND trade.codigo = cod_profesion
JOIN catalogo AS town ON town.tabla = 'comuna_ciudad' AND town.codigo = id_ciudad
