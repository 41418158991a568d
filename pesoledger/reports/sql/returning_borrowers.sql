SELECT carreraid, count(*) AS students
FROM cliente
WHERE carreraid IS NOT NULL
    AND numrun IN (SELECT alumnoid FROM prestamo WHERE year(fecha_inicio) = 2023)
    AND numrun IN (SELECT alumnoid FROM prestamo WHERE year(fecha_inicio) = 2024)
GROUP BY carreraid
