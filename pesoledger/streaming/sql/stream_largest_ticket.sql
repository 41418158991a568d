SELECT DISTINCT ON (numrut_t) numrut_t,
    count(*) OVER (PARTITION BY numrut_t) AS tickets,
    first(nro_ticket) OVER largest AS nro_ticket,
    first(monto_ticket) OVER largest AS monto_ticket,
    first(if(monto_ticket > 50000,
        round(monto_ticket::DECIMAL(30, 2) * if(monto_ticket > 100000, 0.07, 0.05)), 0)::BIGINT
    ) OVER largest AS bonus
FROM tickets_concierto
WHERE numrut_t IS NOT NULL
WINDOW largest AS (PARTITION BY numrut_t ORDER BY monto_ticket DESC NULLS FIRST, nro_ticket DESC)
