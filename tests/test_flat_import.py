"""Tests for importing flat parent and child tables. All test data is synthetic."""

from datetime import datetime

import pytest

from pesoledger.jobs import JOBS
from pesoledger.plans.flat_import import FLAT_SCHEMAS, PARENTS, import_flat_tables
from pesoledger.sources.catalog import describe
from pesoledger.sources.extracts import read_extract
from pesoledger.sources.schemas import SCHEMAS
from tests.support import (
    add_file,
    to_multiset,
    index_by_key,
    only_scalable_steps,
    values,
)

CARD = (500, datetime(2024, 1, 1))
TABLES = {
    "cliente": [{"numrun": 1, "nombre": " Ana "}, (2,)],
    "tarjeta_cliente": [
        (1, *CARD),
        (1, *CARD),
        (1,),
        (9, *CARD),
        (9, *CARD),
        (None, 7),
    ],
    "trabajador": [(5,)],
    "est_civil": [(5, 1), (6, 2)],
    "asignacion_familiar": [(5, None), (5, 30), (5, None)],
    "libro": [(3, "Título")],
    "ejemplar": [(3, 11), (3, 10), *[(0, copy_id) for copy_id in range(50)]],
}


@pytest.fixture(autouse=True)
def forget_imported_tables(spark, warehouse):
    """Drop imported tables: later tests share the catalog and expect no extracts in ``owner``."""
    yield
    for name in map(warehouse.qualified, PARENTS):
        object_type = "VIEW" if describe(spark, name).get("type") == "VIEW" else "TABLE"
        spark.sql(f"DROP {object_type} IF EXISTS {name}")


@pytest.fixture
def flat(tmp_path_factory):
    def write_flat_tables(**tables):
        data_dir = tmp_path_factory.mktemp("flat")
        for name, schema in FLAT_SCHEMAS.items():
            add_file(data_dir, name, tables.get(name, []), schema)
        return str(data_dir)

    return write_flat_tables


@pytest.mark.usefixtures("large_table_paths")
def test_import_nests_child_rows_and_quarantines_orphans(spark, flat, warehouse):
    with only_scalable_steps(spark):
        counts = values(import_flat_tables(spark, flat(**TABLES), warehouse=warehouse))
    assert sorted(counts, key=repr) == [
        ("asignacion_familiar", 5, "imported", 3, 2),
        ("ejemplar", 0, "quarantined", 50, 50),
        ("ejemplar", 3, "imported", 2, 2),
        ("est_civil", 5, "imported", 1, 1),
        ("est_civil", 6, "quarantined", 1, 1),
        ("tarjeta_cliente", 1, "imported", 3, 2),
        ("tarjeta_cliente", 2, "imported", 0, 0),
        ("tarjeta_cliente", 9, "quarantined", 2, 1),
        ("tarjeta_cliente", None, "quarantined", 1, 1),
    ]
    reader_session = spark.newSession()
    assert all(
        reader_session.table(f"owner.{name}").schema == SCHEMAS[name]
        for name in PARENTS
    )
    assert index_by_key(
        reader_session.table("owner.cliente"), "numrun", "nombre", "tarjetas"
    ) == {
        1: (" Ana ", [(None, None), CARD, CARD]),
        2: (None, []),
    }
    assert values(reader_session.table("owner.trabajador"), "asignacion_familiar") == [
        [None, None, 30]
    ]
    quarantined_df = reader_session.table("owner.quarantine_tarjeta_cliente")
    assert to_multiset(quarantined_df) == {(9, *CARD): 2, (None, 7, None): 1}
    assert JOBS["marital_history_audit"](spark, "catalog:owner").isEmpty()


def test_rerun_overwrites_tables_and_failed_run_leaves_them_unchanged(
    spark, flat, warehouse
):
    import_flat_tables(spark, flat(**TABLES), warehouse=warehouse)
    counts_df = import_flat_tables(
        spark, flat(libro=[(0,)], ejemplar=[(0, 1)]), warehouse=warehouse
    )
    assert values(counts_df) == [("ejemplar", 0, "imported", 1, 1)]
    error_cases = {
        "cliente has 2 rows with the key numrun = 1": {"cliente": [(1,), (1,)]},
        "trabajador has 1 rows with the key numrut = null": {"trabajador": [(None,)]},
        "ejemplar has 50 rows for libroid = 0, more than max_children": {
            "libro": [(0,)]
        },
    }
    for error_pattern, tables in error_cases.items():
        with pytest.raises(ValueError, match=error_pattern):
            import_flat_tables(
                spark, flat(**TABLES | tables), max_children=9, warehouse=warehouse
            )
    assert values(read_extract(spark, "catalog:owner", "libro")) == [(0, None, [1])]
