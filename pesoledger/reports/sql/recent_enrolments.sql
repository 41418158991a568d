WITH enrolled AS (
    SELECT *, year(fecha_inscripcion) AS enrolled_in,
        (2 * sum(enrolled_in) OVER () + count(enrolled_in) OVER ())
            // nullif(2 * count(enrolled_in) OVER (), 0) AS usual_year
    FROM cliente
), chosen AS (
    SELECT enrolled.*, upper(kind.descripcion) AS customer_type,
        [array_to_string([upper(word[1]) || lower(word[2:])
            FOR word IN regexp_extract_all(phrase, '[\pL\pN]+|[^\pL\pN]+')], '')
         FOR phrase IN [concat(nombre, ' ', appaterno), trade.descripcion]] AS capitalised
    FROM enrolled
    JOIN catalogo AS kind ON kind.tabla = 'tipo_cliente' AND kind.codigo = cod_tipo_cliente
    JOIN catalogo AS trade ON trade.tabla = 'profesion_oficio' AND trade.codigo = cod_prof_ofic
    WHERE enrolled_in > usual_year AND upper(trade.descripcion) IN ('CONTADOR', 'VENDEDOR')
)
SELECT numrun,
    concat(if(abs(numrun) > 99999999, repeat('#', 11), lpad(format('{:,}', numrun), 11, ' ')),
        '-', dvrun) AS rut,
    capitalised[1] AS name,
    capitalised[2] AS occupation,
    customer_type,
    format('{:04d}', enrolled_in) AS enrol_year,
    lpad(usual_year::TEXT, 5, ' ') AS mean_year
FROM chosen
WHERE customer_type = 'TRABAJADORES DEPENDIENTES'
ORDER BY numrun
