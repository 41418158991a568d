WITH march AS (
    SELECT numrut, dvrut, sueldo_base::DECIMAL(30, 2) AS pay, sum(honorario) AS total
    FROM trabajador
    JOIN asesoria ON id_profesional = numrut
    WHERE strftime(fin_asesoria, '%Y-%m') = '2024-03'
    GROUP BY ALL
)
SELECT numrut, dvrut, round(total)::BIGINT AS fees,
    if(total IS NULL, NULL, round(pay * if(total < 1000000, 1.10, 1.15)))::DECIMAL(18, 2)
        AS sueldo_base
FROM march
ORDER BY numrut
