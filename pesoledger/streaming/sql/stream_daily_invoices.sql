SELECT fecha::DATE AS invoice_day,
    coalesce(MAP {1: 'EFECTIVO', 2: 'TARJETA DEBITO', 3: 'TARJETA CREDITO'}[codpago], 'CHEQUE')
        AS payment,
    count(*) AS invoices,
    coalesce(sum(neto), 0)::DECIMAL(28, 2) AS net,
    coalesce(sum(iva), 0)::DECIMAL(28, 2) AS tax,
    coalesce(sum(total), 0)::DECIMAL(28, 2) AS billed
FROM factura
WHERE fecha IS NOT NULL
GROUP BY invoice_day, payment
