"""Generate small edge-case extracts with nulls, boundary values and deliberately malformed text.

All names, IDs and addresses are synthetic. Only the primary keys are guaranteed to be valid.
"""

import random
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pesoledger.sources.schemas import SCHEMAS

AMOUNTS = """
    0 0.01 0.49 0.50 -0.25 -0.49 -0.50 1 50 -1234.50 99.99 100 474.99 475 49999.99 50000 50000.50
    50001 100000 100000.01 200000 499999.75 500000 500000.50 500001 650000 800000 900000 900000.01
    999949 999950 999999.50 1000000 1200000 1500000 2000000 3000000 9999999.49 9999999.50
    99999999.49 99999999.50 -99999999.50 999999999.50 1234567890123.45
""".split()
PERCENTS = "0 0.5 2 4 4.01 7.5 10 33.33 100 120 -5".split()
TIMES = """
    1900-01-01 1975-06-15T23:00 1975-06-16 2000-02-29 2014-06-15T12:00 2014-06-16 2016-06-15
    2021-03-10 2022-03-31T23:59:59 2022-12-31T23:59:59.999999 2023-01-01 2023-03-01 2023-09-03T00:30
    2023-09-03T00:30 2023-12-31T23:59:59.999999 2024-01-01 2024-02-29T23:59:59 2024-03-01
    2024-03-15T10:00 2024-03-31T23:59:59.999999 2024-04-01 2024-04-30T23:59:59 2024-05-01
    2024-07-01 2024-09-08T00:30 2024-12-01 2024-12-31T23:59:59.999999 2025-01-01 2025-03-05
    2025-06-15 2025-06-15T00:00:01 2026-06-14 2026-06-15 2040-01-31
""".split()
DELAYS = [
    timedelta(hours=hours)
    for hours in (-30, 0, 0.001, 23.999, 24, 96, 200, 1440, 90_000)
]
WORDS = [
    *(
        "",
        " ",
        "ana",
        "ANA-LUZ",
        "o'neil",
        "  maría josé ",
        "ÑANDELUZ",
        "Ñandeluz",
        "nandeluz",
    ),
    *(
        "ñandeluz ",
        "a_b _c_ d",
        "3m x2y",
        "ÉL.ü/ö",
        "жанна",
        "李 li",
        "😀ok",
        "two\nlines",
    ),
    *(
        '"quoted", text',
        "back\\slash\\",
        "ZaPaTo",
        "un zapatón",
        "50% zapatos",
        "cr\r\nlf",
        "#x",
    ),
]
RAW_IDS = [
    *(
        "",
        " ",
        "-",
        "0",
        "00-0",
        "k",
        "1-9",
        "6-k",
        "6-K",
        "0006K",
        "12.345.678-5",
        "12345678-5",
    ),
    *(
        "12,345,678-5",
        "012345678-4",
        "9999999999-9",
        "99999999999-9",
        "sin rut",
        "1-9\n",
        "١-9",
    ),
]
EMAILS = [
    "",
    "@",
    "a@",
    "@b.example",
    "a@B.example",
    "a@b@c.example",
    "no-at-sign",
    "a@ ",
]
LABELS = {
    "tipo_trabajador": ["CAJERO", "Cajero", None],
    "sucursal": ["Norte", "Norte", None],
    "comuna_ciudad": ["villa o'higo-ALTO", "", None],
    "profesion": ["Derecho", None, "derecho"],
    "estado_civil": ["MATRIMONIO", "MATRIMONIO", None],
    "isapre": ["FONASA", "Fonasa", None],
    "afp": ["Fondo Uno", None, ""],
    "bono_escolar": ["Básica", None, "Media"],
    "tipo_cliente": ["Trabajadores dependientes", "TRABAJADORES DEPENDIENTES", None],
    "profesion_oficio": ["vendedor", "CONTADOR", "contador "],
    "carrera": ["Historia", None, "Química"],
    "rebaja_multa": [None, None],
    "tipo_propiedad": ["Casa", "Casa", None],
}
BANDS = {
    "bono_antiguedad": [
        (-1, 0),
        (1, 9),
        (9, 11),
        (11, 11),
        (None, 5),
        (30, 20),
        (50, 2**31 - 1),
    ],
    "valor_multa_prestamo": [
        (1, 4),
        (4, 8),
        (8, 8),
        (8, 60),
        (70, None),
        (700, 2**31 - 1),
    ],
}


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for all twelve extracts, sampled deterministically from the values above."""
    rng = random.Random(seed)
    person_ids = [-5, 0, 7, 99_999_999, 100_000_000, *range(1_000_001, 1_000_176)]
    entity_ids = list(range(-2, 38))

    def nullable_choice(choices: Sequence) -> Callable:
        return lambda: None if rng.random() < 0.1 else rng.choice(choices)

    def nullable_list(gen_item: Callable) -> Callable:
        return lambda: nullable_choice(
            [[nullable_choice([gen_item()])() for _ in range(rng.randrange(5))]]
        )()

    def skewed_choice(ids: list[int]) -> Callable:
        return nullable_choice([*ids, *[ids[2]] * (len(ids) // 2), 404_404, 404_405])

    gen_amount = nullable_choice(AMOUNTS)
    gen_timestamp = nullable_choice(TIMES)
    gen_code = nullable_choice([1, 1, 1, 2, 2, 3, 999])
    type_generators = {
        "string": nullable_choice(WORDS),
        "int": gen_code,
        "bigint": nullable_choice([0, 5_550_100]),
    }
    type_generators |= {"decimal(18,2)": gen_amount, "timestamp_ntz": gen_timestamp}
    column_generators = {
        "rutcliente": nullable_choice(RAW_IDS),
        "mail": nullable_choice(EMAILS),
        "estado": nullable_choice("AAAAaI"),
        "procedencia": nullable_choice("iiiIn"),
        "totalstock": nullable_choice(
            [-3, 0, 24, 25, 39, 40, 60, 61, 70, 71, 80, 81, 2**31 - 1]
        ),
        "superficie": nullable_choice(["0", "-1", "0.01", "30", "45.50", "120"]),
        "comision": nullable_choice(PERCENTS),
        "cod_sector": nullable_choice([3, 3, 4, 4, 5]),
        "tarjetas": nullable_list(
            lambda: (nullable_choice(AMOUNTS[:12])(), gen_timestamp())
        ),
        "est_civil": nullable_list(
            lambda: (gen_code(), nullable_choice([None, *TIMES[-6:]])())
        ),
        "asignacion_familiar": nullable_list(gen_code),
        "ejemplares": nullable_list(gen_code),
        "nro_ticket": skewed_choice(list(range(500))),
        **dict.fromkeys(
            ["numrut_t", "id_profesional", "alumnoid"], skewed_choice(person_ids)
        ),
        **dict.fromkeys(["cod_empresa", "libroid"], skewed_choice(entity_ids)),
    }

    def generate_row(table: str) -> dict:
        return {
            column.name: (
                column_generators.get(column.name)
                or type_generators[column.dataType.simpleString()]
            )()
            for column in SCHEMAS[table]
        }

    primary_keys = {
        "cliente": person_ids,
        "trabajador": person_ids,
        "empresa": entity_ids,
        "libro": entity_ids,
    }
    primary_keys |= dict.fromkeys(["factura", "producto", "propiedad"], range(400))
    primary_keys |= dict.fromkeys(["tickets_concierto", "prestamo"], range(600))
    tables = {
        table: [generate_row(table) | {SCHEMAS[table].names[0]: key} for key in ids]
        for table, ids in primary_keys.items()
    }
    for table in ("asesoria", "comisiones_ticket"):
        rows = [generate_row(table) for _ in range(900)]
        tables[table] = rows + rng.choices(rows[:40], k=100)
    for loan in tables["prestamo"][100:]:
        if loan["fecha_termino"]:
            due_at = datetime.fromisoformat(loan["fecha_termino"])
            loan["fecha_entrega"] = due_at + rng.choice(DELAYS)

    tables["catalogo"] = [
        (name, code, label, nullable_choice(PERCENTS)())
        for name, labels in LABELS.items()
        for code, label in enumerate(labels, 1)
    ] + [
        (name, code, None, nullable_choice([*PERCENTS, "2750.50"])(), *bounds)
        for name, bands in BANDS.items()
        for code, bounds in enumerate(bands, 1)
    ]
    return tables
