WITH printed AS (
    SELECT *,
        [CASE WHEN abs(round(amount)) > 99999999 THEN repeat('#', 12)
              ELSE replace('$' || format('{:,}', round(amount)::BIGINT), '$-', '-$') END
         FOR amount IN [valorcompradolar::DECIMAL(30, 2) * 950, vunitario::DECIMAL(30, 2) * 0.9]]
            AS texts
    FROM producto
    WHERE procedencia = 'i' AND descripcion ILIKE '%zapato%'
)
SELECT codproducto, descripcion,
    coalesce(if(abs(valorcompradolar) >= 100, '######',
        regexp_replace(valorcompradolar::TEXT, '^(-?)0', '\1')) || ' USD', 'Sin registro')
        AS cost_usd,
    coalesce(texts[1] || ' PESOS', 'Sin registro') AS cost_pesos,
    totalstock,
    CASE WHEN totalstock > 60 THEN 'OK'
         WHEN totalstock >= 40 THEN '¡Reabastecer pronto!'
         WHEN totalstock < 40 THEN '¡ ALERTA stock muy bajo!'
         ELSE 'Sin datos' END AS alert,
    if(totalstock > 80, texts[2], 'N/A') AS offer
FROM printed
ORDER BY codproducto DESC
