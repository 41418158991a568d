WITH sales AS (
    SELECT numrut_t AS numrut, count(*) AS tickets, round(sum(monto_ticket))::BIGINT AS sold,
        round(sum(valor_comision))::BIGINT AS commission
    FROM tickets_concierto
    JOIN comisiones_ticket USING (nro_ticket)
    GROUP BY numrut_t
    HAVING sum(monto_ticket) > 50000
), printed AS (
    SELECT sales.*, dvrut, kind.descripcion AS category,
        [array_to_string([upper(word[1]) || lower(word[2:])
            FOR word IN regexp_extract_all(phrase, '[\pL\pN]+|[^\pL\pN]+')], '')
         FOR phrase IN [concat(nombre, ' ', appaterno), town.descripcion]] AS capitalised,
        [if(abs(amount) > 9999999, repeat('#', 11), replace(format('${:,}', amount), '$-', '-$'))
         FOR amount IN [sold, commission]] AS texts
    FROM sales
    JOIN trabajador USING (numrut)
    JOIN catalogo AS kind ON kind.tabla = 'tipo_trabajador' AND kind.codigo = id_categoria_t
    JOIN catalogo AS town ON town.tabla = 'comuna_ciudad' AND town.codigo = id_ciudad
)
SELECT numrut,
    concat(if(abs(numrut) > 99999999, repeat('#', 11), lpad(format('{:,}', numrut), 11, ' ')),
        '-', dvrut) AS rut,
    capitalised[1] AS name,
    tickets, sold, commission,
    texts[1] AS sold_text,
    texts[2] AS commission_text,
    category,
    capitalised[2] AS city
FROM printed
WHERE category = 'CAJERO'
ORDER BY sold_text DESC, numrut
