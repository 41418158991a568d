WITH rated AS (
    SELECT *, saldo::DECIMAL(30, 2) AS balance, credito::DECIMAL(30, 2) AS credit,
        CASE WHEN 2 * balance < credit THEN 'Bueno'
             WHEN 5 * balance <= 4 * credit THEN 'Regular' END AS rating,
        round(if(rating = 'Bueno', credit - balance, balance))::BIGINT AS shown
    FROM cliente
    WHERE estado = 'A' AND credito > 0
)
SELECT numrun,
    lpad(nullif(rutcliente, ''), 14, '*') AS rut,
    array_to_string([upper(word[1]) || lower(word[2:])
        FOR word IN regexp_extract_all(nullif(nombre, ''), '[\pL\pN]+|[^\pL\pN]+')], '') AS name,
    coalesce(telefono::TEXT, 'Sin teléfono') AS phone,
    coalesce(codcomuna::TEXT, 'Sin comuna') AS district,
    estado,
    coalesce(rating || ' (' || if(shown > 999999999, repeat('#', 13), format('${:,}', shown))
        || ')', 'Crítico') AS standing,
    coalesce(nullif(regexp_replace(mail, '^[^@]*@', ''), ''), 'Correo no registrado') AS mail_domain
FROM rated
ORDER BY nullif(nombre, '') NULLS LAST, numrun
