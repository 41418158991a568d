SELECT date_trunc('month', fin_asesoria)::DATE AS fee_month, id_profesional,
    count(*) AS engagements,
    sum(honorario)::DECIMAL(28, 2) AS total_fee,
    (sign(total_fee) * (((abs(total_fee) * 100)::HUGEINT + 50 * count(honorario))
        // (100 * count(honorario))))::BIGINT AS mean_fee
FROM asesoria
WHERE fin_asesoria IS NOT NULL AND id_profesional IS NOT NULL
GROUP BY fee_month, id_profesional
