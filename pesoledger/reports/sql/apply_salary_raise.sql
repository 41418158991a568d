WITH march AS (
    SELECT id_profesional, sum(honorario) AS fees
    FROM asesoria
    WHERE strftime(fin_asesoria, '%Y-%m') = '2024-03'
    GROUP BY id_profesional
)
SELECT numrut, dvrut, nombre, appaterno, cod_profesion, comision,
    CASE WHEN id_profesional IS NULL THEN sueldo_base
         WHEN fees IS NOT NULL
            THEN round(sueldo_base::DECIMAL(30, 2) * if(fees < 1000000, 1.10, 1.15))
    END::DECIMAL(18, 2) AS sueldo_base
FROM trabajador
LEFT JOIN march ON id_profesional = numrut
