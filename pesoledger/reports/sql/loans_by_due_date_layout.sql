SELECT prestamoid, libroid, alumnoid, fecha_inicio, fecha_termino, fecha_entrega
FROM prestamo
WHERE year(fecha_termino) = 2023 AND fecha_entrega > fecha_termino
