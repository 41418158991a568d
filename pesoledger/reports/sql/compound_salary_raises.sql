WITH RECURSIVE marches AS (
    SELECT id_profesional, year(fin_asesoria) AS fee_year, sum(honorario) AS fees
    FROM asesoria
    WHERE month(fin_asesoria) = 3
    GROUP BY ALL
), salaries AS (
    SELECT 2020 AS through_year, numrut, sueldo_base AS start_salary, 0 AS rounds_matched,
        sueldo_base::DECIMAL(28, 2) AS final_salary
    FROM trabajador
    UNION ALL
    SELECT through_year + 1, numrut, start_salary, rounds_matched + (fee_year IS NOT NULL)::INT,
        CASE WHEN fee_year IS NULL THEN final_salary
             WHEN fees IS NOT NULL THEN round(final_salary * if(fees < 1000000, 1.10, 1.15)) END
    FROM salaries
    LEFT JOIN marches ON id_profesional = numrut AND fee_year = through_year + 1
    WHERE through_year < 2025
)
SELECT numrut, start_salary, rounds_matched, final_salary FROM salaries WHERE through_year = 2025
