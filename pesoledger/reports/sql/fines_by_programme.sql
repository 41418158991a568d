WITH late AS (
    SELECT *, date_diff('microsecond', fecha_termino, fecha_entrega) // 86400000000 AS days_late
    FROM prestamo
    WHERE fecha_entrega > fecha_termino AND libroid IN (SELECT libroid FROM libro)
), tariff AS (
    SELECT desde, hasta, valor::DECIMAL(38, 2) AS fine
    FROM catalogo
    WHERE tabla = 'valor_multa_prestamo'
), rebate AS (
    SELECT codigo AS carreraid, valor AS discount FROM catalogo WHERE tabla = 'rebaja_multa'
)
SELECT year(fecha_termino)::INT AS due_year, carreraid,
    count(*) AS late_loans,
    count(*) - count(fine) AS unpriced,
    count(DISTINCT alumnoid) AS students,
    coalesce(sum(round(fine)), 0)::BIGINT AS fines,
    coalesce(sum(round(fine - fine * coalesce(discount, 0) * 0.01)), 0)::BIGINT AS net_fines
FROM late
JOIN cliente ON numrun = alumnoid
LEFT JOIN rebate USING (carreraid)
LEFT JOIN tariff ON desde <= days_late AND days_late < hasta
WHERE carreraid IN (SELECT codigo FROM catalogo WHERE tabla = 'carrera')
GROUP BY due_year, carreraid
