SELECT numrut,
    concat(numrut, '-', dvrut) AS rut,
    concat(nombre, ' ', appaterno) AS name,
    trade.descripcion AS profession,
    cover.descripcion AS insurer,
    sueldo_base,
    (sueldo_base::DECIMAL(38, 2) * coalesce(comision, 0) * 0.01)::DECIMAL(38, 6) AS commission,
    round(sueldo_base::DECIMAL(30, 2)
        * if(sueldo_base <= 500000, 0.05, if(sueldo_base BETWEEN 500001 AND 900000, 0.08, 0.12))
    )::BIGINT AS fee
FROM trabajador
JOIN catalogo AS trade ON trade.tabla = 'profesion' AND trade.codigo = cod_profesion
JOIN catalogo AS cover ON cover.tabla = 'isapre' AND cover.codigo = cod_isapre
