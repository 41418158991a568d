SELECT procedencia,
    CASE WHEN totalstock > 60 THEN 'OK'
         WHEN totalstock >= 40 THEN '¡Reabastecer pronto!'
         WHEN totalstock < 40 THEN '¡ ALERTA stock muy bajo!'
         ELSE 'Sin datos' END AS alert,
    count(*) AS products,
    count(*) - count(valorcompradolar) AS uncosted,
    coalesce(sum(totalstock * round(valorcompradolar::DECIMAL(30, 2) * 950)::HUGEINT), 0)
        ::DECIMAL(38, 0) AS stock_value,
    coalesce(sum(60 - totalstock::BIGINT) FILTER (totalstock < 60), 0)::BIGINT AS units_short
FROM producto
GROUP BY procedencia, alert
