WITH delivered AS (
    SELECT 'invoice_analysis' AS report,
        if(total BETWEEN 0 AND 50000, 'Bajo', if(total BETWEEN 50001 AND 100000, 'Medio', 'Alto'))
            AS label
    FROM factura
    WHERE year(fecha) = 2024
    UNION ALL
    SELECT 'credit_standing',
        CASE WHEN 2 * saldo::DECIMAL(30, 2) < credito THEN 'Bueno'
             WHEN 5 * saldo::DECIMAL(30, 2) <= 4 * credito::DECIMAL(30, 2) THEN 'Regular'
             ELSE 'Crítico' END
    FROM cliente
    WHERE estado = 'A' AND credito > 0
    UNION ALL
    SELECT 'stock_alerts',
        CASE WHEN totalstock > 70 THEN 'OK'
             WHEN totalstock >= 25 THEN '¡Reabastecer pronto!'
             WHEN totalstock < 25 THEN '¡ ALERTA stock muy bajo!'
             ELSE 'Sin datos' END
    FROM producto
    WHERE procedencia = 'i' AND descripcion ILIKE '%zapato%'
)
SELECT report, label, count(*) AS row_count FROM delivered GROUP BY report, label
