WITH fees AS (
    SELECT date_trunc('month', fin_asesoria)::DATE AS fee_month, id_profesional,
        count(*) AS engagements, count(honorario) AS priced,
        sum(honorario) AS total, min(honorario) AS lowest, max(honorario) AS highest
    FROM asesoria
    WHERE fin_asesoria IS NOT NULL AND id_profesional IN (SELECT numrut FROM trabajador)
    GROUP BY ALL
)
SELECT fee_month, id_profesional, engagements,
    round(total)::BIGINT AS total_fee,
    (sign(total) * (((abs(total) * 100)::HUGEINT + 50 * priced) // (100 * priced)))::BIGINT
        AS mean_fee,
    round(lowest)::BIGINT AS min_fee,
    round(highest)::BIGINT AS max_fee
FROM fees
