WITH links (link, code_list) AS (
    VALUES ('trabajador.id_categoria_t', 'tipo_trabajador'), ('trabajador.id_sucursal', 'sucursal'),
        ('trabajador.id_ciudad', 'comuna_ciudad'), ('trabajador.cod_isapre', 'isapre'),
        ('trabajador.cod_afp', 'afp'), ('trabajador.id_escolaridad_t', 'bono_escolar'),
        ('trabajador.cod_profesion', 'profesion'), ('cliente.cod_tipo_cliente', 'tipo_cliente'),
        ('cliente.cod_prof_ofic', 'profesion_oficio'), ('cliente.carreraid', 'carrera'),
        ('propiedad.id_tipo_propiedad', 'tipo_propiedad'),
        ('trabajador.est_civil[].id_estcivil_est', 'estado_civil')
), used AS (
    SELECT 'trabajador.' || coded AS source, code
    FROM trabajador UNPIVOT INCLUDE NULLS (code FOR coded IN (id_categoria_t, id_sucursal,
        id_ciudad, cod_isapre, cod_afp, id_escolaridad_t, cod_profesion))
    UNION ALL
    SELECT 'cliente.' || coded, code
    FROM cliente UNPIVOT INCLUDE NULLS (code FOR coded IN (cod_tipo_cliente, cod_prof_ofic,
        carreraid))
    UNION ALL
    SELECT 'propiedad.id_tipo_propiedad', id_tipo_propiedad FROM propiedad
    UNION ALL
    SELECT 'trabajador.est_civil[].id_estcivil_est', entry.id_estcivil_est
    FROM (SELECT unnest(est_civil) AS entry FROM trabajador)
)
SELECT link,
    count(source) AS row_count,
    count(source) - count(code) AS null_rows,
    count(code) - count(codigo) AS orphan_rows,
    count(DISTINCT code) - count(DISTINCT codigo) AS orphan_keys,
    (SELECT count(*) FROM catalogo AS entry WHERE entry.tabla = code_list) - count(DISTINCT codigo)
        AS unused_entries
FROM links
LEFT JOIN used ON source = link
LEFT JOIN catalogo ON tabla = code_list AND codigo = code
GROUP BY link, code_list
