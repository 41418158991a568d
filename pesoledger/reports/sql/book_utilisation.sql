WITH stock AS (
    SELECT libroid, nombre_libro AS title, list_count(ejemplares) AS copies,
        count(*) FILTER (year(fecha_inicio) = 2023) AS loans
    FROM libro
    LEFT JOIN prestamo USING (libroid)
    GROUP BY ALL
)
SELECT *, copies - loans AS available,
    (200 * loans + copies) // (2 * copies) AS use_pct,
    if(use_pct > 80, 'Alto', if(use_pct > 50, 'Medio', 'Bajo')) AS use_level
FROM stock
WHERE copies > 0
