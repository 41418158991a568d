WITH known AS (
    SELECT replace(ltrim(regexp_replace(rutcliente, '[. -]', '', 'g'), '0'), 'k', 'K') AS typed_id
    FROM cliente
), billing AS (
    SELECT *,
        nullif(replace(ltrim(regexp_replace(rutcliente, '[. -]', '', 'g'), '0'), 'k', 'K'), '')
            AS typed_id
    FROM factura
)
SELECT typed_id, count(*) AS invoices, coalesce(sum(total), 0)::DECIMAL(28, 2) AS billed,
    max(fecha) AS last_invoice
FROM billing
ANTI JOIN known USING (typed_id)
GROUP BY typed_id
