"""Query plan and I/O tests: jobs avoid unscalable operations and scan only the data they need."""

from datetime import date, datetime
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, make_dt_interval, xxhash64

from pesoledger.functions.dates import Period, timestamp_ntz_lit
from pesoledger.jobs import JOBS, check_sql
from pesoledger.reports.lookups import BY_END_DATE
from pesoledger.sources import tables
from pesoledger.sources.date_keys import filter_to_period
from tests.awkward import generate_edge_case_tables
from tests.cases import CODES, make_worker
from tests.stopping import SimulatedCrash, stopping
from tests.support import (
    add_file,
    assert_same_as_sql,
    to_multiset,
    create_df,
    only_scalable_steps,
    get_physical_plan,
    track_rows_shuffled,
    sorting_tasks,
)


def count_scanned_rows(df):
    """Execute the query and return the file scan's output row count."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def read_column_in_file_order(df, column):
    """Return the column's values ordered by file path, then by row position within each file."""
    files = sorted(file.removeprefix("file://") for file in df.inputFiles())
    return [
        value
        for file in files
        for value in pq.ParquetFile(file).read()[column].to_pylist()
    ]


@pytest.mark.usefixtures("large_table_paths")
@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if not check_sql(job)]
)
def test_jobs_without_reference_sql_use_only_scalable_operations(spark, awkward, name):
    with only_scalable_steps(spark):
        JOBS[name](spark, awkward).collect()


@pytest.mark.parametrize(
    ("step", "query"),
    [
        ("all pairs", "SELECT * FROM range(3) a JOIN range(3) b ON a.id < b.id"),
        ("whole table", "SELECT row_number() OVER (ORDER BY id) FROM range(3)"),
        ("whole table", "SELECT sum(id) OVER () FROM range(3)"),
    ],
)
def test_detects_unscalable_operations(spark, step, query):
    with pytest.raises(AssertionError, match=step), only_scalable_steps(spark):
        spark.sql(query).collect()


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("invoice_amount_formats", 0),
        ("marital_history_audit", 0),
        ("invoice_analysis", 1),
        ("worker_roster", 1),
        ("worker_benefits", 1),
        ("tickets_by_number_layout", 1),
        ("borrower_loan_counts", 2),
        ("compound_salary_raises", 2),
        ("commission_reconciliation", 2),
    ],
)
def test_shuffle_count_without_auto_broadcast(
    spark, small_sample, configure, name, shuffles
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert (
        get_physical_plan(JOBS[name](spark, small_sample)).count("- Exchange")
        == shuffles
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("invoice_analysis", "GreaterThanOrEqual(fecha,2024-01-01T00:00)"),
        ("credit_standing", "EqualTo(estado,A)"),
        ("worker_roster", "LessThanOrEqual(sueldo_base,3000000.00)"),
        (
            "fees_before_raise",
            "struct<numrut:bigint,dvrut:string,sueldo_base:decimal(18,2)>",
        ),
        (
            "card_credit_by_age",
            "tarjetas:array<struct<cupo_disp_compra:decimal(18,2)>>",
        ),
        ("approx_frequent_keys", "ReadSchema: struct<numrut_t:bigint>"),
        ("cross_sector_fees", "cod_empresa:bigint,honorario:decimal(18,2)>"),
    ],
)
@pytest.mark.usefixtures("large_table_paths")
def test_predicate_pushdown_and_column_pruning(
    spark, small_sample, configure, name, expected
):
    configure("spark.sql.maxMetadataStringLength", 1_000)
    assert expected in get_physical_plan(JOBS[name](spark, small_sample))


@pytest.mark.parametrize(
    ("name", "table", "share"),
    [
        ("loans_by_due_date_layout", "loans_by_due_date", 0.3),
        ("engagements_by_end_layout", "engagements_by_end_date", 0.1),
        ("surname_lookup_layout", "staff_by_surname", 0.15),
    ],
)
def test_lookup_scans_only_a_fraction_of_rows(
    spark, sample, warehouse, name, table, share
):
    lookup_df = JOBS[name](spark, sample, warehouse=warehouse)
    assert (
        0
        < count_scanned_rows(lookup_df)
        < share * warehouse.table(table).read().count()
    )


@pytest.mark.parametrize(
    ("name", "table", "extract"),
    [
        ("loans_by_due_date_layout", "loans_by_due_date", "prestamo"),
        ("engagements_by_end_layout", "engagements_by_end_date", "asesoria"),
        ("surname_lookup_layout", "staff_by_surname", "trabajador"),
        ("tickets_by_number_layout", "tickets_by_number", "tickets_concierto"),
        ("tickets_by_number_layout", "commissions_by_number", "comisiones_ticket"),
    ],
)
def test_layout_job_overwrites_table_with_all_source_rows(
    spark, small_sample, awkward, warehouse, name, table, extract
):
    for data_dir in (small_sample, awkward):
        JOBS[name](spark, data_dir, warehouse=warehouse)
    source_df = spark.read.parquet(f"{awkward}/{extract}.parquet")
    stored_df = spark.table(warehouse.qualified(table)).select(*source_df.columns)
    assert sorted(stored_df.collect(), key=repr) == sorted(
        source_df.collect(), key=repr
    )


@pytest.mark.parametrize("name", ["cashier_sales", "commission_reconciliation"])
def test_bucketed_tables_avoid_shuffle_unless_stale(
    spark, extracts, warehouse, configure, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    data_dir = extracts(**generate_edge_case_tables(seed=2))
    JOBS["tickets_by_number_layout"](spark, data_dir, warehouse=warehouse)
    for is_current in (True, False):
        result = JOBS[name](spark, data_dir, warehouse=warehouse)
        assert (
            "hashpartitioning(nro_ticket" not in get_physical_plan(result)
        ) == is_current
        assert_same_as_sql(result, check_sql(JOBS[name]), data_dir)
        add_file(data_dir, "comisiones_ticket", [(number, 5) for number in range(600)])


@pytest.mark.usefixtures("large_table_paths")
def test_cashier_sales_filters_out_other_sellers_before_shuffle(spark, extracts):
    cashier_tickets = [
        (1, 1, 60_000),
        (1, 1, 5),
        (2, 1, None),
        (3, 1, 7),
        (None, 1, 9),
        (4, 3, 70_000),
    ]
    other_tickets = [
        (number, (2, 9, None)[number % 3], 60_000) for number in range(3000)
    ]
    data_dir = extracts(
        catalogo=CODES,
        trabajador=[
            make_worker(1),
            make_worker(2, id_categoria_t=2),
            make_worker(3),
            make_worker(3),
            make_worker(None),
        ],
        tickets_concierto=cashier_tickets + other_tickets,
        comisiones_ticket=[(1, 5), (1, 5), (2, None), (4, None), (None, 1), (5, 1)],
    )
    with track_rows_shuffled(spark) as rows_shuffled:
        sales = JOBS["cashier_sales"](spark, data_dir)
        assert (
            assert_same_as_sql(sales, check_sql(JOBS["cashier_sales"]), data_dir) == 3
        )
    assert 0 < max(rows_shuffled) < 100


def test_period_filter_includes_rows_with_null_date_key(spark):
    rows = [
        ("2024-03-09", date(2024, 3, 9)),
        ("2024-03-10", None),
        ("2024-04-01", None),
    ]
    df = create_df(spark, "fecha timestamp_ntz, fecha_day date", rows)
    assert filter_to_period(df, "fecha", Period.month(2024, 3)).count() == 2


def test_timestamp_ntz_filter_alone_does_not_skip_data(spark, warehouse):
    """If this fails on a newer Spark version, the table layouts no longer need a date key."""
    end_time = timestamp_ntz_lit(datetime(2024, 3, 1)).alias("fin_asesoria")
    stored_df = warehouse.rebuild("unkeyed", spark.range(100).select(end_time))
    assert (
        count_scanned_rows(stored_df.filter(Period.year(2020).holds("fin_asesoria")))
        == 100
    )


def test_lookup_within_partition_skips_data_using_file_statistics(spark, warehouse):
    end_time = timestamp_ntz_lit(datetime(2024, 3, 1)) + make_dt_interval(
        col("id") % 30
    )
    secondary_sort_cols = (col("id").alias(name) for name in BY_END_DATE.then_by)
    month_df = spark.range(300_000).select(
        end_time.alias("fin_asesoria"), *secondary_sort_cols
    )
    stored_df = warehouse.rebuild(
        "month", BY_END_DATE.arrange(month_df), BY_END_DATE.folder_column
    )
    day_df = BY_END_DATE.lookup(
        stored_df, Period(datetime(2024, 3, 9), datetime(2024, 3, 10))
    )
    assert day_df.count() == 10_000
    assert count_scanned_rows(day_df) <= 40_000


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("invoice_register_order", "line_no"),
        ("book_utilisation", "libroid"),
        ("monthly_fee_summary", "id_profesional"),
        ("high_credit_cards", "age"),
        ("loans_by_due_date_layout", "fecha_termino"),
    ],
)
def test_stored_table_is_sorted_across_files(spark, sample, configure, name, column):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    stored_df = JOBS[name](spark, sample)
    assert len(stored_df.inputFiles()) > 1
    assert all(
        b is None or a <= b
        for a, b in pairwise(read_column_in_file_order(stored_df, column))
    )


@pytest.fixture
def unsorted_table(spark, warehouse, monkeypatch):
    """Create a table of 12 small unsorted files that together far exceed the per-task sort limit."""
    monkeypatch.setattr(tables, "SORT_BYTES", 2**13)
    df = spark.range(0, 9000, numPartitions=4).select("id", xxhash64("id").alias("key"))
    table = warehouse.table("unsorted").create(df.schema)
    for batch_id in range(3):
        table.append(df.filter(col("id") % 3 == batch_id))
    return table


@pytest.mark.parametrize("files", [1, 3])
def test_compaction_limits_sort_task_size_regardless_of_file_size(
    spark, unsorted_table, files
):
    table_dir = Path(unsorted_table.folder)
    original_rows = to_multiset(unsorted_table.read())
    original_files = set(table_dir.rglob("*.parquet"))
    total_bytes = sum(file.stat().st_size for file in original_files)
    with sorting_tasks(spark) as task_counts:
        unsorted_table.compact(total_bytes // files + 1, "key")
    assert total_bytes / min(task_counts) <= tables.SORT_BYTES

    compacted_files = set(table_dir.rglob("*.parquet")) - original_files
    assert len(compacted_files) == files
    assert all(
        0.5 < file.stat().st_size * files / total_bytes < 1.5
        for file in compacted_files
    )
    keys_per_file = sorted(
        pq.read_table(file)["key"].to_pylist() for file in compacted_files
    )
    assert [key for keys in keys_per_file for key in keys] == sorted(
        key for _, key in original_rows
    )
    assert to_multiset(spark.newSession().table("owner.unsorted")) == original_rows


def test_compaction_crash_before_commit_leaves_rows_unchanged(
    warehouse, unsorted_table
):
    original_rows = to_multiset(unsorted_table.read())
    with stopping(after_commits=0), pytest.raises(SimulatedCrash):
        unsorted_table.compact(2**16, "key")
    assert to_multiset(warehouse.table("unsorted").read()) == original_rows
    warehouse.table("unsorted").compact(2**16, "key")
    assert to_multiset(warehouse.read("unsorted")) == original_rows
