WITH raised AS (
    SELECT trabajador.*, descripcion, valor,
        sueldo_base::DECIMAL(38, 2) * valor * 0.01 AS increase
    FROM trabajador
    JOIN catalogo ON tabla = 'bono_escolar' AND codigo = id_escolaridad_t
    WHERE len(asignacion_familiar) BETWEEN 1 AND 2 OR id_categoria_t IN (
        SELECT codigo FROM catalogo WHERE tabla = 'tipo_trabajador' AND descripcion = 'CAJERO')
), printed AS (
    SELECT *,
        [if(abs(round(amount)) > 9999999, repeat('#', 10), format('{:,}', round(amount)::BIGINT))
         FOR amount IN [sueldo_base, increase, sueldo_base + increase]] AS texts
    FROM raised
)
SELECT numrut,
    concat(numrut, '-', dvrut) AS rut,
    concat(nombre, ' ', appaterno, ' ', apmaterno) AS name,
    descripcion AS education,
    concat(regexp_replace(rtrim(rtrim(valor::TEXT, '0'), '.'), '^(-?)0\.', '\1.'), '%') AS rate,
    texts[1] AS salary,
    texts[2] AS raise_amount,
    texts[3] AS new_salary
FROM printed
ORDER BY valor NULLS LAST, name, numrut
