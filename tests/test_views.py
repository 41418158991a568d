"""Tests that published views persist in the catalog and reflect changes to their base tables."""

import pytest

from pesoledger.jobs import JOBS, check_sql
from pesoledger.sources.catalog import describe, refresh_and_read
from pesoledger.sources.extracts import read_extract
from tests.awkward import generate_edge_case_tables
from tests.support import add_file, assert_same_as_sql, get_physical_plan


def get_unordered_sql(job_name):
    return check_sql(JOBS[job_name]).rpartition("ORDER BY")[0]


@pytest.mark.parametrize(
    ("name", "view"),
    [
        ("company_loyalty", "public.company_loyalty"),
        ("late_fines", "public.late_fines"),
        ("education_raise", "owner.education_raise"),
    ],
)
def test_view_includes_files_added_after_creation(
    spark, extracts, warehouse, name, view
):
    tables = generate_edge_case_tables(seed=4)
    data_dir = extracts(**{table: rows[::2] for table, rows in tables.items()})
    JOBS[name](spark, data_dir, warehouse=warehouse)
    reader_session = spark.newSession()
    initial_count = assert_same_as_sql(
        reader_session.table(view), get_unordered_sql(name), data_dir
    )

    for table, rows in tables.items():
        add_file(data_dir, table, rows[1::2])
    for rows in (
        spark.newSession().table(view),
        refresh_and_read(reader_session, view),
    ):
        assert (
            assert_same_as_sql(rows, get_unordered_sql(name), data_dir) > initial_count
        )
    assert not spark.catalog.getTable(view).isTemporary


def test_fines_view_reflects_rebuilt_loans_and_prunes_by_year(
    spark, extracts, warehouse
):
    tables = generate_edge_case_tables(seed=4)
    data_dir = extracts(**tables | {"prestamo": tables["prestamo"][::2]})
    JOBS["payable_fines"](spark, data_dir, warehouse=warehouse)
    assert describe(spark, "owner.loans_by_due_date")["statistics"]["num_rows"] == 300
    add_file(data_dir, "prestamo", tables["prestamo"][1::2])
    JOBS["loans_by_due_date_layout"](spark, data_dir, warehouse=warehouse)

    fines = spark.newSession().table("public.late_fines")
    assert "PartitionFilters: [(((fecha_termino_year" in get_physical_plan(fines)
    assert_same_as_sql(fines, get_unordered_sql("late_fines"), data_dir)


@pytest.mark.usefixtures("large_table_paths")
def test_fines_view_salts_skewed_keys_and_reads_only_public_aliases(
    spark, awkward, warehouse
):
    plan = get_physical_plan(JOBS["late_fines"](spark, awkward, warehouse=warehouse))
    joins = [line for line in plan.splitlines() if "SortMergeJoin" in line]
    assert ["book_piece" in joins[0], "student_piece" in joins[1]] == [True, True]
    view_sql = describe(spark, "owner.late_fines")["view_text"]
    assert view_sql.count("`.`") == view_sql.count("`public`.`library_") == 6


def test_republishing_library_replaces_all_views(
    spark, small_sample, awkward, warehouse
):
    job = JOBS["library_live_publication"]
    for data_dir in (small_sample, awkward):
        assert_same_as_sql(
            job(spark, data_dir, warehouse=warehouse), check_sql(job), data_dir
        )
    for name in (
        "late_fines",
        "book_utilisation",
        "library_prestamo",
        "library_ejemplar",
    ):
        assert spark.newSession().catalog.getTable(f"public.{name}").tableType == "VIEW"


def test_run_without_warehouse_leaves_public_views_unchanged(
    spark, awkward, empty, warehouse
):
    published_count = JOBS["company_loyalty"](
        spark, awkward, warehouse=warehouse
    ).count()
    JOBS["company_loyalty"](spark, empty)
    assert (
        spark.newSession().table("public.company_loyalty").count()
        == published_count
        > 0
    )


def test_view_over_temp_views_uses_materialised_copies(spark, awkward):
    for table in ("empresa", "asesoria"):
        read_extract(spark, awkward, table).createOrReplaceGlobalTempView(table)
    job = JOBS["company_loyalty"]
    assert_same_as_sql(job(spark, "catalog:global_temp"), check_sql(job), awkward)
