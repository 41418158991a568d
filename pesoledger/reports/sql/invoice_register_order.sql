SELECT row_number() OVER (ORDER BY fecha DESC NULLS FIRST, neto DESC NULLS FIRST, numfactura)
        AS line_no,
    numfactura, fecha, total
FROM factura
