WITH measures AS (
    SELECT 'bono_antiguedad' AS tariff,
        (20250615 - strftime(fecing, '%Y%m%d')::BIGINT) // 10000 AS measure
    FROM trabajador
    WHERE fecing IS NOT NULL
    UNION ALL
    SELECT 'valor_multa_prestamo',
        date_diff('microsecond', fecha_termino, fecha_entrega) // 86400000000
    FROM prestamo
    WHERE fecha_entrega > fecha_termino
), matched AS (
    SELECT tariff, measure,
        (SELECT count(*) FROM catalogo
         WHERE tabla = tariff AND desde <= measure
            AND (measure < hasta OR measure = hasta AND tabla = 'bono_antiguedad')) AS bands,
        count(*) AS affected_rows
    FROM measures
    GROUP BY tariff, measure
)
SELECT *, if(bands = 0, 'gap', 'overlap') AS problem FROM matched WHERE bands <> 1
