WITH ids AS (
    SELECT 'cliente' AS table_name, numrun AS id_number, dvrun AS stored FROM cliente
    UNION ALL
    SELECT 'trabajador', numrut, dvrut FROM trabajador
), summed AS (
    SELECT *, if(id_number BETWEEN 0 AND 9999999999, reverse(id_number::TEXT), NULL) AS digits,
        (11 - list_sum([digits[place + 1]::INT * (2 + place % 6)
            FOR place IN range(len(digits))]) % 11) % 11 AS check_value
    FROM ids
)
SELECT table_name, id_number, stored, if(check_value = 10, 'K', check_value::TEXT) AS expected
FROM summed
WHERE (upper(stored) = expected) IS NOT TRUE
