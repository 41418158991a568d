SELECT nro_ticket, numrut_t, monto_ticket,
    row_number() OVER (
        PARTITION BY numrut_t ORDER BY monto_ticket DESC NULLS FIRST, nro_ticket DESC
    ) AS place
FROM tickets_concierto
