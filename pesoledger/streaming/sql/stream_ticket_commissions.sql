SELECT numrut_t, date_trunc('month', fecha_ticket)::DATE AS sale_month,
    count(*) AS pairs,
    sum(monto_ticket)::DECIMAL(28, 2) AS sold,
    sum(valor_comision)::DECIMAL(28, 2) AS commission
FROM tickets_concierto
JOIN comisiones_ticket USING (nro_ticket)
GROUP BY numrut_t, sale_month
