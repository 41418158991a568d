WITH late AS (
    SELECT *, date_diff('microsecond', fecha_termino, fecha_entrega) // 86400000000 AS days_late
    FROM prestamo
    WHERE fecha_entrega > fecha_termino
), tariff AS (
    SELECT desde, hasta, valor::DECIMAL(38, 2) AS fine
    FROM catalogo
    WHERE tabla = 'valor_multa_prestamo'
), rebate AS (
    SELECT codigo AS carreraid, valor AS discount FROM catalogo WHERE tabla = 'rebaja_multa'
)
SELECT prestamoid, alumnoid, carreraid, days_late,
    round(fine - fine * coalesce(discount, 0) * 0.01)::BIGINT AS net_fine
FROM late
JOIN cliente ON numrun = alumnoid
LEFT JOIN rebate USING (carreraid)
LEFT JOIN tariff ON desde <= days_late AND days_late < hasta
WHERE carreraid IN (SELECT codigo FROM catalogo WHERE tabla = 'carrera')
