WITH work AS (
    SELECT id_profesional AS numrut,
        count(*) FILTER (cod_sector = 3) AS in_banking,
        count(*) FILTER (cod_sector = 4) AS in_retail,
        count(*) FILTER (strftime(fin_asesoria, '%Y-%m') = '2024-04') AS in_april,
        count(*) FILTER (strftime(fin_asesoria, '%Y-%m') = '2024-03') AS in_march,
        sum(honorario) FILTER (strftime(fin_asesoria, '%Y-%m') = '2024-03') AS fees
    FROM asesoria
    LEFT JOIN empresa USING (cod_empresa)
    GROUP BY id_profesional
), staff AS (
    SELECT *,
        CASE WHEN coalesce(in_march, 0) = 0 THEN sueldo_base
             WHEN fees IS NOT NULL
                THEN round(sueldo_base::DECIMAL(30, 2) * if(fees < 1000000, 1.10, 1.15))
        END AS raised
    FROM trabajador
    LEFT JOIN work USING (numrut)
), outputs AS (
    SELECT 'cross_sector' AS output_name, count(*) AS row_count,
        sum(in_banking + in_retail)::DECIMAL(28, 2) AS total
    FROM staff
    WHERE in_banking > 0 AND in_retail > 0
    UNION ALL
    SELECT 'april', count(*), sum(in_april)::DECIMAL(28, 2)
    FROM staff
    WHERE in_april > 0
        AND cod_profesion IN (SELECT codigo FROM catalogo WHERE tabla = 'profesion')
        AND id_ciudad IN (SELECT codigo FROM catalogo WHERE tabla = 'comuna_ciudad')
    UNION ALL SELECT 'before', count(*), sum(sueldo_base) FROM staff WHERE in_march > 0
    UNION ALL SELECT 'after', count(*), sum(raised) FROM staff WHERE in_march > 0
    UNION ALL SELECT 'staff', count(*), sum(raised) FROM staff
)
SELECT output_name, row_count, coalesce(total, 0)::DECIMAL(28, 2) AS control_total FROM outputs
