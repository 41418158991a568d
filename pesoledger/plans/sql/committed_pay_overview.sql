WITH work AS (
    SELECT id_profesional AS numrut,
        count(*) FILTER (month(fin_asesoria) = 3) AS in_march,
        sum(honorario) FILTER (month(fin_asesoria) = 3) AS march,
        sum(honorario) FILTER (month(fin_asesoria) = 4) AS april
    FROM asesoria
    WHERE year(fin_asesoria) = 2024
    GROUP BY id_profesional
), bonuses AS (
    SELECT numrut, count(*) AS bands
    FROM trabajador
    JOIN catalogo AS town ON town.tabla = 'comuna_ciudad' AND town.codigo = id_ciudad
    JOIN catalogo AS pension ON pension.tabla = 'afp' AND pension.codigo = cod_afp
    JOIN catalogo AS cover ON cover.tabla = 'isapre' AND cover.codigo = cod_isapre
    JOIN catalogo AS tariff ON tariff.tabla = 'bono_antiguedad'
        AND (20250615 - strftime(fecing, '%Y%m%d')::INT) // 10000
            BETWEEN tariff.desde AND tariff.hasta
    WHERE fecnac::DATE > DATE '1975-06-15' AND (pension.valor > 4 OR cover.valor > 4)
    GROUP BY numrut
)
SELECT numrut,
    CASE WHEN coalesce(in_march, 0) = 0 THEN sueldo_base
         WHEN march IS NOT NULL
            THEN round(sueldo_base::DECIMAL(30, 2) * if(march < 1000000, 1.10, 1.15))
    END::DECIMAL(18, 2) AS sueldo_base,
    CASE WHEN cod_profesion IN (SELECT codigo FROM catalogo WHERE tabla = 'profesion')
            AND id_ciudad IN (SELECT codigo FROM catalogo WHERE tabla = 'comuna_ciudad')
        THEN round(april)::BIGINT
    END AS april_fees,
    coalesce(bands, 0) AS bonus_rows
FROM trabajador
LEFT JOIN work USING (numrut)
LEFT JOIN bonuses USING (numrut)
