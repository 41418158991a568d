WITH holders AS (
    SELECT cod_tipo_cliente,
        (20250615 - strftime(fecha_nacimiento, '%Y%m%d')::INT) // 10000 AS age,
        [card.cupo_disp_compra FOR card IN tarjetas IF card.cupo_disp_compra IS NOT NULL] AS credits
    FROM cliente
)
SELECT cod_tipo_cliente,
    (floor(age / 10) * 10)::INT AS age_decade,
    count(*) AS customers,
    count(*) FILTER (len(credits) > 0) AS holders,
    coalesce(sum(len(credits)), 0)::BIGINT AS cards,
    coalesce(sum(list_sum(credits)), 0)::DECIMAL(28, 2) AS total_credit,
    (sign(total_credit) * (((abs(total_credit) * 100)::HUGEINT + 50 * cards)
        // nullif(100 * cards, 0)))::BIGINT AS mean_credit
FROM holders
GROUP BY cod_tipo_cliente, age_decade
