WITH march AS (
    SELECT numrut, sueldo_base AS old_salary, sum(honorario) AS fees
    FROM trabajador
    JOIN asesoria ON id_profesional = numrut
    WHERE strftime(fin_asesoria, '%Y-%m') = '2024-03'
    GROUP BY ALL
)
SELECT numrut, old_salary,
    if(fees IS NULL, NULL, round(old_salary::DECIMAL(30, 2) * if(fees < 1000000, 1.10, 1.15)))
        ::DECIMAL(18, 2) AS new_salary,
    (new_salary - old_salary)::DECIMAL(28, 2) AS increase
FROM march
WHERE new_salary IS DISTINCT FROM old_salary
