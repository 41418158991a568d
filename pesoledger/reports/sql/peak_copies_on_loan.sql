WITH spans AS (
    SELECT libroid, fecha_inicio AS taken, least(fecha_entrega, TIMESTAMP '2025-06-15') AS back
    FROM prestamo
    WHERE back > taken
), levels AS (
    SELECT libroid, instant, sum(step) OVER (PARTITION BY libroid ORDER BY instant) AS lent
    FROM (SELECT libroid, unnest([taken, back]) AS instant, unnest([1, -1]) AS step FROM spans)
), peaks AS (
    SELECT * FROM levels
    QUALIFY row_number() OVER (PARTITION BY libroid ORDER BY lent DESC, instant) = 1
)
SELECT libroid,
    coalesce(list_count(ejemplares), 0) AS copies,
    coalesce(lent, 0)::BIGINT AS peak_loans,
    instant AS peak_at,
    greatest(peak_loans - copies, 0) AS shortfall
FROM libro
LEFT JOIN peaks USING (libroid)
