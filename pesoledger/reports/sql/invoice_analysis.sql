WITH printed AS (
    SELECT *,
        [CASE WHEN abs(round(amount)) > 99999999 THEN repeat('#', 12)
              ELSE replace('$' || format('{:,}', round(amount)::BIGINT), '$-', '-$') END
         FOR amount IN [neto, iva, total]] AS texts
    FROM factura
    WHERE year(fecha) = 2024
)
SELECT numfactura,
    strftime(fecha, '%d') || ' de ' || rpad([
        'Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',
        'Octubre', 'Noviembre', 'Diciembre'][month(fecha)], 10, ' ') AS issued,
    lpad(nullif(rutcliente, ''), 10, '0') AS rut,
    texts[1] AS net_text,
    texts[2] AS tax_text,
    texts[3] AS total_text,
    if(total BETWEEN 0 AND 50000, 'Bajo', if(total BETWEEN 50001 AND 100000, 'Medio', 'Alto'))
        AS size_class,
    coalesce(MAP {1: 'EFECTIVO', 2: 'TARJETA DEBITO', 3: 'TARJETA CREDITO'}[codpago], 'CHEQUE')
        AS payment
FROM printed
ORDER BY fecha DESC NULLS FIRST, neto DESC NULLS FIRST, numfactura
