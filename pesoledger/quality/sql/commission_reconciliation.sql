WITH paired AS (
    SELECT nro_ticket, numrut_t, monto_ticket, sold IS NOT NULL AS has_ticket,
        count(booked) AS commission_rows,
        sum(valor_comision)::DECIMAL(28, 2) AS commission,
        count(DISTINCT coalesce(valor_comision::TEXT, 'none')) AS amounts
    FROM (SELECT *, true AS sold FROM tickets_concierto)
    FULL JOIN (SELECT *, true AS booked FROM comisiones_ticket) USING (nro_ticket)
    GROUP BY ALL
)
SELECT nro_ticket, numrut_t, monto_ticket, commission_rows, commission,
    CASE WHEN NOT has_ticket THEN 'no_ticket' WHEN commission_rows = 0 THEN 'no_commission'
         WHEN amounts = 1 THEN 'repeated' ELSE 'split' END AS finding
FROM paired
WHERE NOT (has_ticket AND commission_rows = 1)
