WITH late AS (
    SELECT *, date_diff('microsecond', fecha_termino, fecha_entrega) // 86400000000 AS days_late
    FROM prestamo
    WHERE year(fecha_termino) = 2023 AND fecha_entrega > fecha_termino
), tariff AS (
    SELECT * FROM catalogo WHERE tabla = 'valor_multa_prestamo'
), rebate AS (
    SELECT * FROM catalogo WHERE tabla = 'rebaja_multa'
)
SELECT prestamoid,
    nombre_libro AS title,
    concat(nombre, ' ', appaterno, ' ', apmaterno) AS student,
    course.descripcion AS programme,
    days_late,
    round(tariff.valor)::BIGINT AS fine,
    round(tariff.valor - tariff.valor::DECIMAL(38, 2) * coalesce(rebate.valor, 0) * 0.01)::BIGINT
        AS net_fine
FROM late
JOIN libro USING (libroid)
JOIN cliente ON numrun = alumnoid
JOIN catalogo AS course ON course.tabla = 'carrera' AND course.codigo = carreraid
LEFT JOIN rebate ON rebate.codigo = carreraid
LEFT JOIN tariff ON tariff.desde <= days_late AND days_late < tariff.hasta
ORDER BY prestamoid
