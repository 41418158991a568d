WITH overdue AS (
    SELECT prestamoid, libroid, alumnoid,
        date_diff('microsecond', fecha_termino, TIMESTAMP '2024-12-01') // 86400000000
            AS days_overdue
    FROM prestamo
    WHERE fecha_termino < TIMESTAMP '2024-12-01'
        AND coalesce(fecha_entrega > TIMESTAMP '2024-12-01', true)
)
SELECT overdue.*, round(valor)::BIGINT AS fine
FROM overdue
LEFT JOIN (SELECT * FROM catalogo WHERE tabla = 'valor_multa_prestamo')
    ON desde <= days_overdue AND days_overdue < hasta
