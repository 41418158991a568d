WITH parsed AS (
    SELECT numfactura, regexp_replace(rutcliente, '[., -]', '', 'g') AS bare,
        if(regexp_full_match(bare, '[0-9]{1,10}[0-9kK]'), bare, NULL) AS readable,
        readable[:-2] AS digits
    FROM factura
), weighted AS (
    SELECT *,
        (11 - list_sum([reverse(digits)[place + 1]::INT * (2 + place % 6)
            FOR place IN range(len(digits))]) % 11) % 11 AS expected
    FROM parsed
)
SELECT numfactura,
    digits::BIGINT AS id_number,
    upper(readable[-1]) AS check_char,
    id_number || '-' || check_char AS rut,
    CASE WHEN coalesce(bare, '') = '' THEN 'missing'
         WHEN readable IS NULL THEN 'unreadable'
         WHEN check_char = if(expected = 10, 'K', expected::TEXT) THEN 'valid'
         ELSE 'wrong_check' END AS verdict
FROM weighted
