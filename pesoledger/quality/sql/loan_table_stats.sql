SELECT 'prestamoid' AS column_name, count(*) AS row_count,
    count(*) - count(prestamoid) AS null_count, count(DISTINCT prestamoid) AS distinct_count,
    min(prestamoid) AS min_id, max(prestamoid) AS max_id,
    NULL::TIMESTAMP AS min_time, NULL::TIMESTAMP AS max_time
FROM prestamo
UNION ALL
SELECT 'libroid', count(*), count(*) - count(libroid), count(DISTINCT libroid),
    min(libroid), max(libroid), NULL, NULL
FROM prestamo
UNION ALL
SELECT 'alumnoid', count(*), count(*) - count(alumnoid), count(DISTINCT alumnoid),
    min(alumnoid), max(alumnoid), NULL, NULL
FROM prestamo
UNION ALL
SELECT 'fecha_inicio', count(*), count(*) - count(fecha_inicio), count(DISTINCT fecha_inicio),
    NULL, NULL, min(fecha_inicio), max(fecha_inicio)
FROM prestamo
UNION ALL
SELECT 'fecha_termino', count(*), count(*) - count(fecha_termino), count(DISTINCT fecha_termino),
    NULL, NULL, min(fecha_termino), max(fecha_termino)
FROM prestamo
UNION ALL
SELECT 'fecha_entrega', count(*), count(*) - count(fecha_entrega), count(DISTINCT fecha_entrega),
    NULL, NULL, min(fecha_entrega), max(fecha_entrega)
FROM prestamo
