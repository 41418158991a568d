WITH listed AS (
    SELECT trabajador.*, kind.descripcion AS category,
        [array_to_string([upper(word[1]) || lower(word[2:])
            FOR word IN regexp_extract_all(phrase, '[\pL\pN]+|[^\pL\pN]+')], '')
         FOR phrase IN [concat(nombre, ' ', appaterno, ' ', apmaterno), town.descripcion]]
            AS capitalised
    FROM trabajador
    JOIN catalogo AS kind ON kind.tabla = 'tipo_trabajador' AND kind.codigo = id_categoria_t
    JOIN catalogo AS town ON town.tabla = 'comuna_ciudad' AND town.codigo = id_ciudad
    WHERE sueldo_base BETWEEN 650000 AND 3000000
)
SELECT numrut,
    concat(if(abs(numrut) > 99999999, repeat('#', 11), lpad(format('{:,}', numrut), 11, ' ')),
        '-', dvrut) AS rut,
    capitalised[1] AS full_name,
    category,
    capitalised[2] AS city,
    format('${:,}', round(sueldo_base)::BIGINT) AS salary
FROM listed
ORDER BY city DESC NULLS FIRST, sueldo_base, numrut
