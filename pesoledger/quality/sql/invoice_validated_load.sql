WITH judged AS (
    SELECT *,
        CASE WHEN fecha IS NULL THEN 'no_date'
             WHEN NOT regexp_matches(coalesce(rutcliente, ''), '[0-9]') THEN 'no_customer'
             WHEN list_count([neto, iva, total]) < 3 THEN 'no_amount'
             WHEN total < 0 THEN 'negative_total'
             WHEN neto::DECIMAL(30, 2) + iva <> total THEN 'sum_mismatch' END AS reason
    FROM factura
)
SELECT numfactura, if(reason IS NULL, 'accepted', 'quarantined') AS outcome, reason, total
FROM judged
