SELECT date_trunc('month', fecha)::DATE AS invoice_month,
    if(total BETWEEN 0 AND 50000, 'Bajo', if(total BETWEEN 50001 AND 100000, 'Medio', 'Alto'))
        AS size_class,
    count(*) AS invoices,
    coalesce(sum(total), 0)::DECIMAL(28, 2) AS billed,
    coalesce(sum(total) FILTER (codpago = 1), 0)::DECIMAL(28, 2) AS cash,
    coalesce(sum(total) FILTER (codpago = 2), 0)::DECIMAL(28, 2) AS debit,
    coalesce(sum(total) FILTER (codpago = 3), 0)::DECIMAL(28, 2) AS credit,
    (billed - cash - debit - credit)::DECIMAL(28, 2) AS cheque
FROM factura
GROUP BY invoice_month, size_class
