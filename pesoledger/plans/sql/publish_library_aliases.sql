WITH relations AS (
    SELECT 'alumno' AS relation, count(carreraid) AS row_count FROM cliente
    UNION ALL SELECT 'prestamo', count(*) FROM prestamo
    UNION ALL SELECT 'libro', count(*) FROM libro
    UNION ALL SELECT 'ejemplar', coalesce(sum(len(ejemplares)), 0)::BIGINT FROM libro
    UNION ALL SELECT 'carrera', count(*) FROM catalogo WHERE tabla = 'carrera'
    UNION ALL SELECT 'valor_multa_prestamo', count(*) FROM catalogo
    WHERE tabla = 'valor_multa_prestamo'
    UNION ALL SELECT 'rebaja_multa', count(*) FROM catalogo WHERE tabla = 'rebaja_multa'
)
SELECT relation, unnest(['private', 'public']) AS visibility, row_count FROM relations
