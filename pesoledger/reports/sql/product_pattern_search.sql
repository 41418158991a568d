WITH patterns(pattern_no, pattern) AS (
    VALUES (1, '%zapato%'), (2, 'zapat_ %'), (3, '%0!% algod_n%'), (4, '%charol_segunda%'),
        (5, '%negro\gris%'), (6, '%niño n° 2_'), (7, '%!_%')
)
SELECT pattern_no, codproducto, descripcion, totalstock
FROM producto
JOIN patterns ON upper(descripcion) LIKE upper(pattern) ESCAPE '!'
WHERE descripcion <> ''
