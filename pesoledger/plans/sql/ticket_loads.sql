-- The ledger without its row numbers, which only have to be unique and rise from load to load.
SELECT if(fecha_ticket < TIMESTAMP '2025-01-01', 1, 2) AS load_no,
    nro_ticket, numrut_t, monto_ticket, NULL::TEXT AS remark
FROM tickets_concierto
