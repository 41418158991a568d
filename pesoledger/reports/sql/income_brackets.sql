SELECT numrun,
    concat(if(abs(numrun) > 99999999, repeat('#', 11), format('{:,}', numrun)), '-', dvrun) AS rut,
    concat(nombre, ' ', appaterno, ' ', apmaterno) AS full_name,
    celular, renta,
    'TRAMO ' || CASE WHEN renta > 1500000 THEN 4 WHEN renta > 1000000 THEN 3
                     WHEN renta > 500000 THEN 2 ELSE 1 END AS bracket
FROM cliente
WHERE celular IS NOT NULL AND renta BETWEEN 200000 AND 2000000
ORDER BY full_name, numrun
