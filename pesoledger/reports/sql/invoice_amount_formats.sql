WITH amounts AS (
    SELECT numfactura, total, round(total)::BIGINT AS pesos,
        (abs(total::DECIMAL(38, 2)) * 100)::HUGEINT AS cents,
        (2 * cents + 950) // (2 * 950) AS usd_cents
    FROM factura
)
SELECT numfactura,
    replace(format('{:,}', pesos), ',', '.') AS grouped_text,
    replace('$' || grouped_text, '$-', '-$') AS currency_text,
    if(abs(pesos) > 9999999, repeat('#', 10), lpad(grouped_text, 10, ' ')) AS padded_text,
    CASE WHEN total = 0 THEN '0'
         ELSE if(total < 0, '-', '') || ltrim((cents // 100)::TEXT, '0')
            || rtrim(',' || lpad((cents % 100)::TEXT, 2, '0'), ',0') END AS plain_text,
    if(total < 0 AND usd_cents > 0, '-', '') || ltrim((usd_cents // 100)::TEXT, '0')
        || ',' || lpad((usd_cents % 100)::TEXT, 2, '0') || ' USD' AS usd_text
FROM amounts
