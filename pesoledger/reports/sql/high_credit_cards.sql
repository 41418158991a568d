WITH cards AS (
    SELECT numrun, dvrun, fecha_nacimiento, card.cupo_disp_compra AS credit,
        max(credit) FILTER (year(card.fecha_solic_tarjeta) = 2024) OVER () AS bar
    FROM (SELECT *, unnest(tarjetas) AS card FROM cliente)
)
SELECT numrun,
    concat('RUT:',
        if(abs(numrun) > 99999999, repeat('#', 11), lpad(format('{:,}', numrun), 11, ' ')),
        '-', dvrun) AS rut,
    (20250615 - strftime(fecha_nacimiento, '%Y%m%d')::INT) // 10000 AS age,
    '$' || if(abs(round(credit)) > 999999999, repeat('#', 12),
        format('{:,}', round(credit)::BIGINT)) AS credit_text,
    '$' || if(abs(round(bar)) > 999999, repeat('#', 8), format('{:,}', round(bar)::BIGINT))
        AS bar_text,
    2024 AS compared_year
FROM cards
WHERE credit >= bar
