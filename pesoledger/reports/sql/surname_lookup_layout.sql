SELECT numrut, nombre, appaterno, apmaterno, upper(apmaterno) AS surname_key
FROM trabajador
WHERE surname_key = upper('ñandeluz')
