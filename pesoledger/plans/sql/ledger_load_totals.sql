-- The control totals around a compaction, without the row numbers, which may have any gaps.
WITH loads AS (
    SELECT *,
        CASE WHEN year(fecha_ticket) < 2024 THEN 1
             WHEN year(fecha_ticket) = 2024 THEN 1 + quarter(fecha_ticket)
             ELSE 6
        END::INT AS load_no
    FROM tickets_concierto
)
SELECT stage, load_no, count(*) AS tickets, count(DISTINCT numrut_t) AS sellers,
    coalesce(sum(monto_ticket), 0)::DECIMAL(28, 2) AS sold
FROM loads
JOIN (VALUES ('before', 5), ('after', 6)) AS stages (stage, last_load) ON load_no <= last_load
GROUP BY stage, load_no
