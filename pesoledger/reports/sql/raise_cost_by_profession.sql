WITH march AS (
    SELECT numrut, cod_profesion, sueldo_base::DECIMAL(30, 2) AS old_pay,
        10 + 5 * (sum(honorario) >= 1000000)::INT AS raise_pct
    FROM trabajador
    JOIN asesoria ON id_profesional = numrut
    WHERE strftime(fin_asesoria, '%Y-%m') = '2024-03'
    GROUP BY ALL
)
SELECT cod_profesion, raise_pct, count(*) AS workers,
    coalesce(sum(old_pay), 0)::DECIMAL(28, 2) AS old_payroll,
    coalesce(sum(new_pay), 0)::DECIMAL(28, 2) AS new_payroll,
    coalesce(sum(new_pay - old_pay), 0)::DECIMAL(28, 2) AS extra_cost
FROM (SELECT *, round(old_pay * (100 + raise_pct) * 0.01) AS new_pay FROM march)
GROUP BY cod_profesion, raise_pct
