WITH top_tickets AS (
    SELECT numrut_t AS numrut, first(monto_ticket ORDER BY monto_ticket DESC NULLS FIRST) AS top
    FROM tickets_concierto
    GROUP BY numrut_t
), workers AS (
    SELECT id_sucursal, sueldo_base::DECIMAL(38, 2) AS pay, top::DECIMAL(38, 2) AS top,
        (20250615 - strftime(fecing, '%Y%m%d')::INT) // 10000 AS tenure,
        (SELECT descripcion FROM catalogo WHERE tabla = 'isapre' AND codigo = cod_isapre)
            AS insurer,
        (SELECT valor FROM catalogo WHERE tabla = 'bono_escolar' AND codigo = id_escolaridad_t)
            AS education_pct
    FROM trabajador
    LEFT JOIN top_tickets USING (numrut)
)
SELECT id_sucursal,
    count(*) AS workers,
    coalesce(sum(round(pay)), 0)::BIGINT AS salaries,
    coalesce(sum(round(pay * 0.01)) FILTER (insurer = 'FONASA'), 0)::BIGINT AS health_bonus,
    coalesce(sum(round(pay * if(tenure <= 10, 0.10, 0.15))), 0)::BIGINT AS tenure_bonus,
    coalesce(sum(round(pay * education_pct * 0.01)), 0)::BIGINT AS education_bonus,
    coalesce(sum(round(top * if(top > 100000, 0.07, 0.05))) FILTER (top > 50000), 0)::BIGINT
        AS ticket_bonus,
    salaries + health_bonus + tenure_bonus + education_bonus + ticket_bonus AS total_cost
FROM workers
GROUP BY id_sucursal
