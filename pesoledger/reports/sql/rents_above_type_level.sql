WITH cents AS (
    SELECT nro_propiedad, id_tipo_propiedad,
        (valor_arriendo::DECIMAL(30, 2) * 100)::HUGEINT AS rent,
        (superficie::DECIMAL(30, 2) * 100)::HUGEINT AS area,
        sum(rent) OVER kind * count(area) OVER kind AS level_rent,
        sum(area) OVER kind * count(rent) OVER kind AS level_area
    FROM propiedad
    WHERE id_tipo_propiedad IS NOT NULL
    WINDOW kind AS (PARTITION BY id_tipo_propiedad)
)
SELECT nro_propiedad, id_tipo_propiedad,
    (sign(rent) * ((2 * abs(rent) + area) // (2 * area)))::BIGINT AS own_ratio,
    (sign(level_rent) * ((2 * abs(level_rent) + level_area) // (2 * level_area)))::BIGINT
        AS type_ratio
FROM cents
WHERE area > 0 AND level_area > 0 AND 2 * rent * level_area > 3 * area * level_rent
