-- The bonus table without its row numbers, which only have to be unique.
WITH top_tickets AS (
    SELECT DISTINCT ON (numrut_t) numrut_t AS numrut, nro_ticket,
        monto_ticket::DECIMAL(30, 2) AS top
    FROM tickets_concierto
    ORDER BY numrut_t, monto_ticket DESC NULLS FIRST, nro_ticket DESC
), workers AS (
    SELECT *, (20250615 - strftime(fecing, '%Y%m%d')::INT) // 10000 AS tenure,
        if(top > 50000, top * if(top > 100000, 0.07, 0.05), 0) AS extra
    FROM trabajador
    LEFT JOIN top_tickets USING (numrut)
    WHERE fecnac::DATE > DATE '1975-06-15'
)
SELECT numrut,
    tariff.codigo AS band,
    concat(numrut, '-', dvrut) AS rut,
    concat(nombre, ' ', appaterno, ' ', apmaterno) AS name,
    if(abs(round(sueldo_base)) > 9999999, repeat('#', 10),
        format('{:,}', round(sueldo_base)::BIGINT)) AS salary,
    coalesce(nro_ticket::TEXT, 'No hay info') AS ticket,
    concat(direccion, ', ', town.descripcion) AS address,
    concat(pension.descripcion, ' / ', cover.descripcion) AS health,
    coalesce(round(top)::TEXT, 'No hay info') AS amount,
    round(extra)::TEXT AS bonus,
    round(sueldo_base + extra)::TEXT AS with_bonus,
    round(sueldo_base::DECIMAL(38, 2) * (100 + tariff.valor) * 0.01)::TEXT AS with_tenure
FROM workers
JOIN catalogo AS town ON town.tabla = 'comuna_ciudad' AND town.codigo = id_ciudad
JOIN catalogo AS pension ON pension.tabla = 'afp' AND pension.codigo = cod_afp
JOIN catalogo AS cover ON cover.tabla = 'isapre' AND cover.codigo = cod_isapre
JOIN catalogo AS tariff
    ON tariff.tabla = 'bono_antiguedad' AND tenure BETWEEN tariff.desde AND tariff.hasta
WHERE pension.valor > 4 OR cover.valor > 4
ORDER BY round(sueldo_base + extra) DESC NULLS FIRST, name, numrut, band
