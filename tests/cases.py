"""Synthetic lookup codes and row builders for tests with hand-computed expected results."""

from datetime import datetime, timedelta

from pesoledger.sources.schemas import CODED_COLUMNS

CODES = [
    ("tipo_trabajador", 1, "CAJERO"),
    ("tipo_trabajador", 2, "CONSULTOR"),
    ("sucursal", 1, "Norte"),
    ("sucursal", 2, "Sur"),
    ("comuna_ciudad", 1, "puerto ALTO"),
    ("profesion", 1, "Derecho"),
    ("estado_civil", 1, "SOLTERÍA"),
    ("isapre", 1, "FONASA", 4),
    ("afp", 1, "Fondo Uno", "4.01"),
    ("afp", 2, "Fondo Dos", 4),
    ("bono_escolar", 1, "Básica", "0.5"),
    ("bono_antiguedad", 1, None, 3, 1, 5),
    ("bono_antiguedad", 2, None, 10, 5, 10),
    ("tipo_cliente", 1, "Trabajadores dependientes"),
    ("profesion_oficio", 1, "CONTADOR"),
    ("tipo_propiedad", 1, "Casa"),
    ("carrera", 1, "Historia"),
    ("carrera", 2, "Química"),
    ("rebaja_multa", 1, None, 50),
    ("rebaja_multa", 2, None, 100),
    ("valor_multa_prestamo", 1, None, "100.50", 1, 4),
    ("valor_multa_prestamo", 2, None, 900, 4, 8),
]
DEFAULT_WORKER_CODES = dict.fromkeys(CODED_COLUMNS["trabajador"], 1)


def make_worker(numrut, salary=1_000_000, **overrides):
    defaults = {
        "fecing": "2023-01-01",
        "fecnac": "1990-01-01",
        "est_civil": [(1, None)],
    }
    return {
        "numrut": numrut,
        "sueldo_base": salary,
        **DEFAULT_WORKER_CODES,
        **defaults,
        **overrides,
    }


def make_late_loan(loan_id, hours_late, borrower=1, book=1):
    due_at = datetime(2023, 5, 1, 23)
    return (loan_id, book, borrower, None, due_at, due_at + timedelta(hours=hours_late))


STUDENTS = [{"numrun": 1, "carreraid": 1}, {"numrun": 2, "carreraid": 2}, {"numrun": 3}]
