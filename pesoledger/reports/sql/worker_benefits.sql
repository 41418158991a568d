WITH statuses AS (
    SELECT numrut, descripcion AS status, entry.fecter_estcivil AS status_end, count(*) AS entries
    FROM (SELECT numrut, unnest(est_civil) AS entry FROM trabajador)
    JOIN catalogo ON tabla = 'estado_civil' AND codigo = entry.id_estcivil_est
    WHERE coalesce(entry.fecter_estcivil > TIMESTAMP '2025-06-15', true)
    GROUP BY ALL
), amounts AS (
    SELECT trabajador.*, cover.descripcion AS insurer, pension.descripcion AS fund,
        (20250615 - strftime(fecing, '%Y%m%d')::INT) // 10000 AS tenure,
        round(sueldo_base)::BIGINT AS pay,
        if(insurer = 'FONASA', round(sueldo_base::DECIMAL(30, 2) * 0.01), 0)::BIGINT AS for_health,
        round(sueldo_base::DECIMAL(30, 2) * if(tenure <= 10, 0.10, 0.15))::BIGINT AS for_tenure
    FROM trabajador
    JOIN catalogo AS cover ON cover.tabla = 'isapre' AND cover.codigo = cod_isapre
    JOIN catalogo AS pension ON pension.tabla = 'afp' AND pension.codigo = cod_afp
)
SELECT numrut, status, status_end,
    concat(if(abs(numrut) > 99999999, repeat('#', 11), lpad(format('{:,}', numrut), 11, ' ')),
        '-', dvrut) AS rut,
    array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN
        regexp_extract_all(concat(nombre, ' ', appaterno), '[\pL\pN]+|[^\pL\pN]+')], '') AS name,
    year(fecing)::INT AS hire_year,
    tenure,
    entries * coalesce(list_count(asignacion_familiar), 0) AS dependants,
    insurer,
    if(abs(pay) > 9999999, repeat('#', 10), lpad(format('{:,}', pay), 10, ' ')) AS salary,
    if(abs(for_health) > 9999, repeat('#', 6), lpad(format('{:,}', for_health), 6, ' '))
        AS health_bonus,
    if(abs(for_tenure) > 9999999, repeat('#', 10), lpad(format('{:,}', for_tenure), 10, ' '))
        AS tenure_bonus,
    fund
FROM amounts
JOIN statuses USING (numrut)
ORDER BY numrut, status NULLS LAST, status_end NULLS LAST
