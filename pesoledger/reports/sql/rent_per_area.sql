WITH sums AS (
    SELECT descripcion AS property_type, count(*) AS property_count,
        (sum(valor_arriendo) * 100)::HUGEINT AS rent, count(valor_arriendo) AS rents,
        (sum(superficie) * 100)::HUGEINT AS area, count(superficie) AS areas
    FROM propiedad
    JOIN catalogo ON tabla = 'tipo_propiedad' AND codigo = id_tipo_propiedad
    GROUP BY descripcion
)
SELECT property_type, property_count,
    (sign(rent) * ((abs(rent) + 50 * rents) // (100 * rents)))::BIGINT AS mean_rent,
    (sign(area) * ((abs(area) + 50 * areas) // (100 * areas)))::BIGINT AS mean_area,
    (sign(rent) * sign(area)
        * ((2 * abs(rent) * areas + abs(area) * rents) // (2 * abs(area) * rents)))::BIGINT
        AS ratio,
    CASE WHEN ratio > 2500 THEN 'Alto' WHEN ratio > 1500 THEN 'Medio' ELSE 'Económico' END
        AS price_class
FROM sums
WHERE ratio > 1000
ORDER BY ratio DESC, property_type NULLS LAST
