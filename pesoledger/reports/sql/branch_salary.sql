WITH sums AS (
    SELECT kind.descripcion AS category, office.descripcion AS branch,
        (sum(sueldo_base) * 100)::HUGEINT AS cents, count(sueldo_base) AS paid
    FROM trabajador
    JOIN catalogo AS kind ON kind.tabla = 'tipo_trabajador' AND kind.codigo = id_categoria_t
    JOIN catalogo AS office ON office.tabla = 'sucursal' AND office.codigo = id_sucursal
    GROUP BY category, branch
)
SELECT category, branch,
    (sign(cents) * ((abs(cents) + 50 * paid) // (100 * paid)))::BIGINT AS mean_salary,
    if(mean_salary > 99999999999, repeat('#', 15), format('{:,}', mean_salary)) AS mean_text
FROM sums
WHERE mean_salary >= 900000
ORDER BY mean_text DESC, category NULLS LAST, branch NULLS LAST
