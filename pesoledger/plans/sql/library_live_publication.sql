WITH held AS (
    SELECT libroid, count(*) AS loans
    FROM prestamo
    WHERE year(fecha_inicio) = 2023 AND month(fecha_inicio) < 7
    GROUP BY libroid
), late AS (
    SELECT *, date_diff('microsecond', fecha_termino, fecha_entrega) // 86400000000 AS days_late
    FROM prestamo
    WHERE year(fecha_termino) = 2023 AND fecha_entrega > fecha_termino
), fined AS (
    SELECT libroid, count(*) AS loans,
        sum(round(tariff.valor::DECIMAL(38, 2) * (100 - coalesce(rebate.valor, 0)) * 0.01)) AS net
    FROM late
    JOIN cliente ON numrun = alumnoid
    JOIN catalogo AS course ON course.tabla = 'carrera' AND course.codigo = carreraid
    LEFT JOIN (FROM catalogo WHERE tabla = 'rebaja_multa') AS rebate ON rebate.codigo = carreraid
    LEFT JOIN (FROM catalogo WHERE tabla = 'valor_multa_prestamo') AS tariff
        ON tariff.desde <= days_late AND days_late < tariff.hasta
    GROUP BY libroid
)
SELECT libroid,
    coalesce(held.loans, 0) AS stock_loans,
    coalesce(fined.loans, 0) AS late_loans,
    coalesce(net, 0)::BIGINT AS net_fines
FROM libro
LEFT JOIN held USING (libroid)
LEFT JOIN fined USING (libroid)
WHERE list_count(ejemplares) > 0
