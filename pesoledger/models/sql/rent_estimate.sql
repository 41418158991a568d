WITH lines AS (
    SELECT id_tipo_propiedad, count(*) AS fitted, count(DISTINCT superficie) AS areas,
        avg(valor_arriendo) AS mean_rent,
        regr_slope(valor_arriendo, superficie) AS slope,
        regr_intercept(valor_arriendo, superficie) AS intercept
    FROM propiedad
    WHERE valor_arriendo > 0 AND superficie > 0
    GROUP BY id_tipo_propiedad
)
SELECT nro_propiedad, coalesce(fitted, 0) AS training_rows, valor_arriendo,
    CASE WHEN superficie > 0 THEN if(areas = 1, mean_rent, intercept + slope * superficie) END
        AS estimated_rent
FROM propiedad
LEFT JOIN lines USING (id_tipo_propiedad)
