WITH late AS (
    SELECT *, date_diff('microsecond', fecha_termino, fecha_entrega) // 86400000000 AS days_late
    FROM prestamo
    WHERE year(fecha_termino) = 2023 AND fecha_entrega > fecha_termino
        AND libroid IN (SELECT libroid FROM libro)
), rebate AS (
    SELECT codigo AS carreraid, valor AS discount FROM catalogo WHERE tabla = 'rebaja_multa'
), priced AS (
    SELECT alumnoid, course.descripcion AS programme, days_late,
        round(tariff.valor::DECIMAL(38, 2) * (100 - coalesce(discount, 0)) * 0.01) AS net_fine
    FROM late
    JOIN cliente ON numrun = alumnoid
    LEFT JOIN rebate USING (carreraid)
    JOIN catalogo AS course ON course.tabla = 'carrera' AND course.codigo = carreraid
    JOIN catalogo AS tariff ON tariff.tabla = 'valor_multa_prestamo'
        AND tariff.desde <= days_late AND days_late < tariff.hasta
)
SELECT alumnoid, programme, count(*) AS fined_loans, max(days_late) AS longest_delay,
    sum(net_fine)::BIGINT AS owed
FROM priced
WHERE net_fine > 0
GROUP BY alumnoid, programme
ORDER BY owed DESC, alumnoid
