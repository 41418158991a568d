WITH stock AS (
    SELECT libroid, nombre_libro AS title, list_count(ejemplares) AS copies, count(*) AS loans
    FROM libro
    JOIN prestamo USING (libroid)
    WHERE year(fecha_inicio) = 2023
    GROUP BY ALL
)
SELECT *, copies - loans AS available, (200 * loans + copies) // (2 * copies) AS use_pct
FROM stock
WHERE copies > 0 AND 1000 * loans >= 805 * copies
