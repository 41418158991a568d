WITH children AS (
    SELECT 'tickets_concierto.numrut_t' AS link, numrut_t AS id FROM tickets_concierto
    UNION ALL SELECT 'comisiones_ticket.nro_ticket', nro_ticket FROM comisiones_ticket
    UNION ALL SELECT 'asesoria.id_profesional', id_profesional FROM asesoria
    UNION ALL SELECT 'asesoria.cod_empresa', cod_empresa FROM asesoria
    UNION ALL SELECT 'prestamo.libroid', libroid FROM prestamo
    UNION ALL SELECT 'prestamo.alumnoid', alumnoid FROM prestamo
), parents AS (
    SELECT 'tickets_concierto.numrut_t' AS link, numrut AS id FROM trabajador
    UNION ALL SELECT 'comisiones_ticket.nro_ticket', nro_ticket FROM tickets_concierto
    UNION ALL SELECT 'asesoria.id_profesional', numrut FROM trabajador
    UNION ALL SELECT 'asesoria.cod_empresa', cod_empresa FROM empresa
    UNION ALL SELECT 'prestamo.libroid', libroid FROM libro
    UNION ALL SELECT 'prestamo.alumnoid', numrun FROM cliente
), orphans AS (
    SELECT * FROM children ANTI JOIN parents USING (link, id) WHERE id IS NOT NULL
), childless AS (
    SELECT * FROM parents ANTI JOIN children USING (link, id)
)
SELECT audited AS link,
    (SELECT count(*) FROM children WHERE children.link = audited) AS row_count,
    (SELECT count(*) FROM children WHERE children.link = audited AND id IS NULL) AS null_rows,
    (SELECT count(*) FROM orphans WHERE orphans.link = audited) AS orphan_rows,
    (SELECT count(DISTINCT id) FROM orphans WHERE orphans.link = audited) AS orphan_keys,
    (SELECT count(*) FROM childless WHERE childless.link = audited) AS childless_parents
FROM (VALUES ('tickets_concierto.numrut_t'), ('comisiones_ticket.nro_ticket'),
    ('asesoria.id_profesional'), ('asesoria.cod_empresa'), ('prestamo.libroid'),
    ('prestamo.alumnoid')) AS links (audited)
