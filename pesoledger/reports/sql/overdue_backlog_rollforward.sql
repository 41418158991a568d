WITH loans AS (
    SELECT carreraid, fecha_termino::DATE AS due_day, fecha_entrega::DATE AS return_day,
        fecha_termino IS NOT NULL AND coalesce(fecha_entrega > fecha_termino, true) AS overdue
    FROM prestamo
    LEFT JOIN cliente ON numrun = alumnoid
), days AS (
    SELECT range::DATE AS backlog_day FROM range(DATE '2023-01-01', DATE '2024-01-01', INTERVAL 1 DAY)
), counted AS (
    SELECT carreraid, backlog_day,
        count(*) FILTER (due_day = backlog_day) AS due,
        count(*) FILTER (return_day = backlog_day) AS returned,
        count(*) FILTER (
            overdue AND due_day < backlog_day AND coalesce(return_day >= backlog_day, true)) AS opening,
        count(*) FILTER (overdue AND due_day = backlog_day) AS fell_overdue,
        count(*) FILTER (overdue AND return_day = backlog_day) AS cleared,
        count(*) FILTER (
            overdue AND due_day <= backlog_day AND coalesce(return_day > backlog_day, true)) AS closing
    FROM loans, days
    GROUP BY carreraid, backlog_day
)
SELECT * FROM counted WHERE due + returned + opening > 0
