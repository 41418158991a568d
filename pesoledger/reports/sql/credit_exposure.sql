SELECT numrun,
    CASE WHEN 2 * saldo::DECIMAL(30, 2) < credito THEN 'Bueno'
         WHEN 5 * saldo::DECIMAL(30, 2) <= 4 * credito::DECIMAL(30, 2) THEN 'Regular'
         ELSE 'Crítico' END AS standing,
    count(numfactura) AS invoices,
    coalesce(sum(total), 0)::DECIMAL(28, 2) AS billed,
    billed > credito AS above_credit
FROM cliente
LEFT JOIN (SELECT * FROM factura WHERE year(fecha) = 2024) AS invoice
    ON regexp_matches(cliente.rutcliente, '[^0. -]')
    AND replace(ltrim(regexp_replace(cliente.rutcliente, '[. -]', '', 'g'), '0'), 'k', 'K')
        = replace(ltrim(regexp_replace(invoice.rutcliente, '[. -]', '', 'g'), '0'), 'k', 'K')
WHERE estado = 'A' AND credito > 0
GROUP BY numrun, saldo, credito
