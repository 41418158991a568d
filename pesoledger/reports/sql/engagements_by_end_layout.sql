SELECT id_profesional, cod_empresa, honorario, fin_asesoria, fecha_registro
FROM asesoria
WHERE strftime(fin_asesoria, '%Y-%m') IN ('2024-03', '2024-04')
