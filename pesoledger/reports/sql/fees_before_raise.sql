SELECT numrut, dvrut, round(sum(honorario))::BIGINT AS fees, sueldo_base
FROM trabajador
JOIN asesoria ON id_profesional = numrut
WHERE strftime(fin_asesoria, '%Y-%m') = '2024-03'
GROUP BY ALL
ORDER BY numrut
