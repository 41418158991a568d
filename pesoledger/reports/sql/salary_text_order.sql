SELECT numrut,
    replace(format('{:,}', round(sueldo_base)::BIGINT), ',', '.') AS salary_text,
    round(sueldo_base)::BIGINT AS parsed,
    row_number() OVER (ORDER BY salary_text DESC NULLS FIRST, numrut) AS text_place,
    row_number() OVER (ORDER BY parsed DESC NULLS FIRST, numrut) AS number_place
FROM trabajador
