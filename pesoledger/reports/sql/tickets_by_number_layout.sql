WITH tickets AS (
    SELECT nro_ticket, fecha_ticket, monto_ticket, count(booked.nro_ticket) AS bookings,
        sum(valor_comision) AS earned
    FROM tickets_concierto
    LEFT JOIN comisiones_ticket AS booked USING (nro_ticket)
    GROUP BY ALL
)
SELECT date_trunc('month', fecha_ticket)::DATE AS sale_month,
    count(*) AS tickets,
    count(*) FILTER (bookings > 0) AS commissioned,
    coalesce(sum(monto_ticket), 0)::DECIMAL(28, 2) AS sold,
    coalesce(sum(earned), 0)::DECIMAL(28, 2) AS commission
FROM tickets
GROUP BY sale_month
