WITH keys AS (
    SELECT 'catalogo' AS table_name, tabla IS NULL AS starts_null, (tabla, codigo)::TEXT AS id
    FROM catalogo
    UNION ALL SELECT 'cliente', numrun IS NULL, [numrun]::TEXT FROM cliente
    UNION ALL SELECT 'factura', numfactura IS NULL, [numfactura]::TEXT FROM factura
    UNION ALL SELECT 'producto', codproducto IS NULL, [codproducto]::TEXT FROM producto
    UNION ALL SELECT 'propiedad', nro_propiedad IS NULL, [nro_propiedad]::TEXT FROM propiedad
    UNION ALL SELECT 'trabajador', numrut IS NULL, [numrut]::TEXT FROM trabajador
    UNION ALL SELECT 'tickets_concierto', nro_ticket IS NULL, [nro_ticket]::TEXT
    FROM tickets_concierto
    UNION ALL SELECT 'comisiones_ticket', nro_ticket IS NULL, comisiones_ticket::TEXT
    FROM comisiones_ticket
    UNION ALL SELECT 'empresa', cod_empresa IS NULL, [cod_empresa]::TEXT FROM empresa
    UNION ALL SELECT 'asesoria', id_profesional IS NULL, asesoria::TEXT FROM asesoria
    UNION ALL SELECT 'libro', libroid IS NULL, [libroid]::TEXT FROM libro
    UNION ALL SELECT 'prestamo', prestamoid IS NULL, [prestamoid]::TEXT FROM prestamo
)
SELECT table_name,
    count(id) AS row_count,
    count(id) - count(DISTINCT id) AS surplus_rows,
    count(*) FILTER (starts_null) AS null_first
FROM (VALUES ('catalogo'), ('cliente'), ('factura'), ('producto'), ('propiedad'), ('trabajador'),
    ('tickets_concierto'), ('comisiones_ticket'), ('empresa'), ('asesoria'), ('libro'),
    ('prestamo')) AS extracts (table_name)
LEFT JOIN keys USING (table_name)
GROUP BY table_name
