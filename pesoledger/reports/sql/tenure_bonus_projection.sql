WITH outlook AS (
    SELECT plan_year, sueldo_base::DECIMAL(38, 2) AS pay,
        (plan_year * 10000 + 615 - strftime(fecing, '%Y%m%d')::INT) // 10000 AS tenure
    FROM (SELECT *, unnest([2025, 2026, 2027, 2028, 2029]) AS plan_year FROM trabajador)
)
SELECT plan_year, codigo AS band, count(*) AS workers,
    coalesce(sum(round(pay * valor * 0.01)), 0)::BIGINT AS bonus_cost
FROM outlook
LEFT JOIN (SELECT * FROM catalogo WHERE tabla = 'bono_antiguedad') ON tenure BETWEEN desde AND hasta
GROUP BY plan_year, band
