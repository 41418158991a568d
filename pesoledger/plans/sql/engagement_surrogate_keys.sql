SELECT 999 + row_number() OVER (
        ORDER BY fin_asesoria NULLS LAST, id_profesional NULLS LAST, cod_empresa NULLS LAST,
            honorario NULLS LAST, fecha_registro NULLS LAST
    ) AS engagement_id,
    id_profesional, cod_empresa, honorario, fin_asesoria, fecha_registro
FROM asesoria
