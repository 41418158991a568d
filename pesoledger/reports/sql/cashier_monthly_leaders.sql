SELECT date_trunc('month', fecha_ticket)::DATE AS sale_month, id_sucursal, numrut,
    count(*) AS tickets,
    sum(monto_ticket)::DECIMAL(28, 2) AS sold,
    (sum(sold) OVER (PARTITION BY sale_month, id_sucursal))::DECIMAL(28, 2) AS branch_sold
FROM tickets_concierto
JOIN trabajador ON numrut = numrut_t
JOIN catalogo ON tabla = 'tipo_trabajador' AND codigo = id_categoria_t AND descripcion = 'CAJERO'
WHERE fecha_ticket IS NOT NULL AND monto_ticket IS NOT NULL
GROUP BY sale_month, id_sucursal, numrut
QUALIFY row_number() OVER (PARTITION BY sale_month, id_sucursal ORDER BY sold DESC, numrut DESC) = 1
