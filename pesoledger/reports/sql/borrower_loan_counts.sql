SELECT numrun, carreraid,
    count(prestamoid) AS loans,
    count(prestamoid) FILTER (fecha_entrega > fecha_termino) AS late_returns,
    count(prestamoid) FILTER (fecha_entrega IS NULL) AS unreturned,
    max(fecha_inicio) AS last_loan
FROM cliente
LEFT JOIN prestamo ON alumnoid = numrun
WHERE carreraid IS NOT NULL
GROUP BY numrun, carreraid
