"""Test loads and multi-step pipelines for persisted output, crash recovery and idempotency."""

import csv
import shutil
from datetime import date, datetime
from decimal import Decimal
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from pesoledger.functions.dates import REPORT_DATE
from pesoledger.jobs import JOBS, check_sql
from pesoledger.plans import (
    bonus_detail,
    consulting_close,
    deliveries,
    fee_history,
    registration,
)
from pesoledger.plans.ticket_ledger import (
    append_load,
    ticket_ledger_append,
    ticket_ledger_compaction,
)
from pesoledger.quality.printing import field_overflow_audit
from pesoledger.reports.raises import apply_salary_raise, salary_raise_changes
from pesoledger.reports.staff import pay_statement
from pesoledger.sources.intake import Stretch, iter_pending_ingestions
from pesoledger.sources.names import read_public
from pesoledger.sources.schemas import SCHEMAS, SchemaMismatch
from pesoledger.sources.tables import Batch
from tests.stopping import SimulatedCrash, stopping
from tests.support import (
    add_file,
    assert_same_as_sql,
    to_multiset,
    connect_duckdb,
    track_files_read,
    index_by_key,
    get_physical_plan,
    values,
)

BONUS_SQL = check_sql(bonus_detail.bonus_load, "bonus_details")


def test_bonus_load(spark, any_extracts):
    loaded_df = bonus_detail.bonus_load(spark, any_extracts)
    row_count = assert_same_as_sql(loaded_df.drop("num"), BONUS_SQL, any_extracts)
    assert (
        len({row_id for row_id in values(loaded_df, "num") if row_id > 0}) == row_count
    )


def test_bonus_reload_removes_stale_rows_and_does_not_reuse_ids(
    spark, any_extracts, warehouse
):
    reloaded_df = bonus_detail.bonus_reload_rerun(
        spark, any_extracts, warehouse=warehouse
    )
    sql = (
        f"SELECT numrut, band, with_bonus FROM ({BONUS_SQL.rpartition('ORDER BY')[0]})"
    )
    row_count = assert_same_as_sql(
        reloaded_df.drop("num", "earlier_max"), sql, any_extracts
    )
    assert (
        len(
            {
                n
                for n, previous_max in values(reloaded_df, "num", "earlier_max")
                if n > previous_max
            }
        )
        == row_count
    )
    assert warehouse.table("bonus_detail").schema == bonus_detail.BONUS_SCHEMA
    assert "new_salary" in spark.table("education_raise").columns


def test_failed_bonus_reload_keeps_previous_load_visible(
    spark, small_sample, warehouse
):
    previous_df = bonus_detail.bonus_load(
        spark, small_sample, as_of=datetime(2024, 6, 15), warehouse=warehouse
    )
    with stopping(after_commits=0), pytest.raises(SimulatedCrash):
        bonus_detail.run_payroll(warehouse, small_sample, REPORT_DATE)
    assert to_multiset(warehouse.table("bonus_detail").read()) == to_multiset(
        previous_df
    )

    reloaded_df = bonus_detail.bonus_load(spark, small_sample, warehouse=warehouse)
    assert min(values(reloaded_df, "num")) > max(values(previous_df, "num"))


def test_ticket_ledger(spark, any_extracts, warehouse):
    ledger_df = ticket_ledger_append(spark, any_extracts, warehouse=warehouse)
    sql = check_sql(ticket_ledger_append, "ticket_loads")
    assert_same_as_sql(ledger_df.drop("num"), sql, any_extracts)
    load_no_by_id = index_by_key(ledger_df, "num", "load_no")
    assert all(row_id > 0 for row_id in load_no_by_id)
    assert [load_no_by_id[row_id] for row_id in sorted(load_no_by_id)] == sorted(
        load_no_by_id.values()
    )

    assert to_multiset(
        ticket_ledger_append(spark, any_extracts, warehouse=warehouse)
    ) == to_multiset(ledger_df)
    with pytest.raises(SchemaMismatch, match="no column id"):
        append_load(warehouse.table("ticket_ledger"), Batch("by hand"), spark.range(1))


def test_incremental_run_appends_new_files_as_next_load(spark, extracts, warehouse):
    data_dir = extracts(
        tickets_concierto=[(1, 7, 10, "2024-12-31"), (2, 7, 10, "2025-01-01")]
    )
    initial_df = ticket_ledger_append(spark, data_dir, warehouse=warehouse)
    add_file(
        data_dir, "tickets_concierto", [(3, 7, 10, "2021-01-01"), (4, 7, 10, None)]
    )
    for _ in range(2):
        ledger_df = ticket_ledger_append(spark, data_dir, warehouse=warehouse)
    assert index_by_key(ledger_df, "nro_ticket", "load_no") == {1: 1, 2: 2, 3: 3, 4: 3}
    assert min(values(ledger_df.filter("load_no = 3"), "num")) > max(
        values(initial_df, "num")
    )
    assert to_multiset(spark.newSession().table("owner.ticket_ledger")) == to_multiset(
        ledger_df
    )


def test_compaction_preserves_totals_and_removes_small_files(
    spark, any_extracts, warehouse
):
    totals_df = ticket_ledger_compaction(spark, any_extracts, warehouse=warehouse)
    sql = check_sql(ticket_ledger_compaction, "ledger_load_totals")
    assert_same_as_sql(totals_df.drop("first_num", "last_num"), sql, any_extracts)
    id_ranges = sorted(values(totals_df, "stage", "load_no", "first_num", "last_num"))
    before, after = (
        [row[1:] for row in id_ranges if row[0] == stage]
        for stage in ("before", "after")
    )
    assert before == after[:5]
    assert all(previous[2] < current[1] for previous, current in pairwise(after))
    assert len(list(Path(warehouse.folder, "ticket_ledger").rglob("*.parquet"))) == 2


@pytest.mark.parametrize("commits", [6, 7, 8])
def test_compaction_recovers_from_crash_without_data_loss(
    spark, small_sample, warehouse, commits
):
    with stopping(after_commits=commits), pytest.raises(SimulatedCrash):
        ticket_ledger_compaction(spark, small_sample, warehouse=warehouse)
    files_after_crash = set(Path(warehouse.folder).rglob("*.parquet"))
    totals_df = ticket_ledger_compaction(spark, small_sample, warehouse=warehouse)
    sql = check_sql(ticket_ledger_compaction, "ledger_load_totals")
    assert_same_as_sql(totals_df.drop("first_num", "last_num"), sql, small_sample)
    assert all(file.exists() for file in files_after_crash)


def test_compaction_lists_superseded_directories_for_retention(
    spark, small_sample, warehouse
):
    ticket_ledger_append(spark, small_sample, warehouse=warehouse)
    previous_locations = warehouse.table("ticket_ledger").locations
    ticket_ledger_compaction(spark, small_sample, warehouse=warehouse)
    bytes_by_folder = index_by_key(
        spark.newSession().table("owner.ticket_ledger_leftovers"), "folder", "bytes"
    )
    assert bytes_by_folder == {
        folder: sum(file.stat().st_size for file in Path(folder).glob("*.parquet"))
        for folder in previous_locations
    }
    for folder in bytes_by_folder:
        shutil.rmtree(folder)
    ticket_ledger_compaction(spark, small_sample, warehouse=warehouse)
    assert warehouse.read("ticket_ledger_leftovers").isEmpty()
    sql = check_sql(ticket_ledger_append, "ticket_loads")
    assert_same_as_sql(warehouse.read("ticket_ledger").drop("num"), sql, small_sample)


def test_refresh_recomputes_reports_without_reapplying_raise(
    spark, extracts, warehouse
):
    data_dir = extracts(
        catalogo=[("profesion", 1), ("comuna_ciudad", 1)],
        trabajador=[
            {"numrut": 1, "sueldo_base": 1000, "cod_profesion": 1, "id_ciudad": 1}
        ],
        asesoria=[(1, None, 5, "2024-03-01"), (1, None, 10, "2024-04-01")],
    )
    with pytest.raises(ValueError, match="not finished"):
        consulting_close.refresh_close(warehouse, data_dir, REPORT_DATE)
    consulting_close.run_close(warehouse, data_dir, REPORT_DATE)
    add_file(
        data_dir,
        "asesoria",
        [(1, None, 10**6, "2024-03-02"), (1, None, 90, "2024-04-30")],
    )
    for _ in range(2):
        consulting_close.refresh_close(warehouse, data_dir, REPORT_DATE)
        reader_session = spark.newSession()
        assert values(reader_session.table("owner.close_2024_april"), "total_fee") == [
            100
        ]
        assert values(reader_session.table("owner.close_2024_before")) == [
            (1, None, 5, 1000)
        ]
        assert values(reader_session.table("owner.close_2024_after")) == [
            (1, None, 1_000_005, 1100)
        ]
        assert values(reader_session.table("owner.staff"), "sueldo_base") == [1100]


@pytest.mark.parametrize("commits", range(8))
def test_close_resumes_after_crash_at_any_step(spark, small_sample, warehouse, commits):
    with stopping(after_commits=commits), pytest.raises(SimulatedCrash):
        consulting_close.run_close(warehouse, small_sample, REPORT_DATE)
    consulting_close.run_close(warehouse, small_sample, REPORT_DATE)
    sql = check_sql(consulting_close.consulting_close_run)
    assert_same_as_sql(
        consulting_close.control_totals(warehouse, REPORT_DATE), sql, small_sample
    )


def test_close_reuses_previously_applied_raise(spark, small_sample, warehouse):
    apply_salary_raise(spark, small_sample, warehouse=warehouse)
    totals_df = consulting_close.consulting_close_run(
        spark, small_sample, warehouse=warehouse
    )
    assert_same_as_sql(
        totals_df, check_sql(consulting_close.consulting_close_run), small_sample
    )


def test_salary_raise_is_applied_once_per_year(spark, extracts, warehouse):
    worker = {
        "numrut": 1,
        "sueldo_base": 1000,
        "est_civil": [(1, None)],
        "direccion": "Calle 1",
    }
    engagements = [(1, None, 5, "2024-03-01"), (1, None, 5, "2025-03-01")]
    data_dir = extracts(trabajador=[worker], asesoria=engagements)

    def apply_raise(year):
        staff_df = apply_salary_raise(
            spark, data_dir, as_of=datetime(year, 6, 1), warehouse=warehouse
        )
        return values(staff_df, "sueldo_base")

    assert [apply_raise(year) for year in (2025, 2025, 2026, 2025)] == [
        [1100],
        [1100],
        [1210],
        [1210],
    ]
    changes_df = salary_raise_changes(spark, data_dir, warehouse=warehouse)
    assert values(changes_df) == [(1, 1000, 1100, 100)]
    stored_df = warehouse.table("staff").read()
    assert stored_df.schema == SCHEMAS["trabajador"]
    assert values(stored_df, "est_civil", "direccion") == [([(1, None)], "Calle 1")]


def test_listing_salary_changes_does_not_apply_raise(spark, small_sample, warehouse):
    with pytest.raises(ValueError, match="has not taken"):
        salary_raise_changes(spark, small_sample, warehouse=warehouse)
    assert not warehouse.table("staff").exists


def test_raise_overflow_leaves_all_salaries_unchanged(spark, extracts, warehouse):
    salaries = {1: Decimal(1000), 2: Decimal("9999999999999999.99")}
    data_dir = extracts(
        trabajador=[
            {"numrut": worker_id, "sueldo_base": salary}
            for worker_id, salary in salaries.items()
        ],
        asesoria=[(worker_id, None, 5, "2024-03-01") for worker_id in salaries],
    )
    with pytest.raises(PySparkException, match="does not fit sueldo_base"):
        apply_salary_raise(spark, data_dir, warehouse=warehouse)
    assert (
        index_by_key(warehouse.table("staff").read(), "numrut", "sueldo_base")
        == salaries
    )


def test_backfill_overwrites_only_target_month_partition(spark, extracts, warehouse):
    engagements = [(1, None, 10, "2024-03-31"), (1, None, 10, "2024-04-30")]
    data_dir = extracts(trabajador=[(1,)], asesoria=engagements)
    initial_df = fee_history.fee_summary_backfill(spark, data_dir, warehouse=warehouse)
    add_file(data_dir, "asesoria", engagements)
    with stopping(after_commits=0), pytest.raises(SimulatedCrash):
        fee_history.fee_summary_backfill(spark, data_dir, warehouse=warehouse)
    assert to_multiset(warehouse.table("fee_history").read()) == to_multiset(initial_df)

    backfilled_df = fee_history.fee_summary_backfill(
        spark, data_dir, warehouse=warehouse
    )
    assert index_by_key(backfilled_df, "fee_month", "total_fee") == {
        date(2024, 3, 1): 10,
        date(2024, 4, 1): 20,
    }
    (unchanged_file,) = set(initial_df.inputFiles()) & set(backfilled_df.inputFiles())
    assert "2024-03-01" in unchanged_file


@pytest.mark.parametrize("commits", range(4))
def test_fee_batches_merge_exactly_once_after_crash(spark, awkward, warehouse, commits):
    with stopping(after_commits=commits), pytest.raises(SimulatedCrash):
        fee_history.fee_summary_upsert(spark, awkward, warehouse=warehouse)
    merged_df = fee_history.fee_summary_upsert(spark, awkward, warehouse=warehouse)
    assert_same_as_sql(merged_df, check_sql(fee_history.fee_summary_upsert), awkward)


@pytest.mark.parametrize("booked", ["2025-07-01", "2021-01-01", None])
def test_incremental_run_merges_new_bookings_exactly_once(
    spark, extracts, warehouse, booked
):
    data_dir = extracts(asesoria=[(1, None, 10, "2024-03-01", "2024-03-01")])
    fee_history.fee_summary_upsert(spark, data_dir, warehouse=warehouse)
    add_file(data_dir, "asesoria", [(1, None, 90, "2024-03-31", booked)])
    later_range = {"opening": datetime(2025, 6, 1), "closing": datetime(2026, 1, 1)}
    for date_range in (later_range, later_range, {}):
        merged_df = fee_history.fee_summary_upsert(
            spark, data_dir, warehouse=warehouse, **date_range
        )
        assert values(merged_df) == [(date(2024, 3, 1), 1, 2, 100, 50)]


def test_upsert_detects_new_bookings_in_catalog_table(spark, extracts, warehouse):
    data_dir = extracts(asesoria=[(1, None, 10, "2024-03-01")])
    for expected_total in (10, 20):
        warehouse.register_extract(data_dir, "asesoria")
        merged_df = fee_history.fee_summary_upsert(
            spark, "catalog:owner_sources", warehouse=warehouse
        )
        assert values(merged_df, "total_fee") == [expected_total]
        add_file(data_dir, "asesoria", [(1, None, 10, "2024-03-01")])


def test_ingestion_reads_only_new_files_and_checkpoint_size_is_constant(
    spark, extracts, warehouse
):
    data_dir = extracts()
    for _ in range(20):
        add_file(data_dir, "asesoria", [(1, None, 10, "2024-03-01")])
    fee_history.fee_summary_upsert(spark, data_dir, warehouse=warehouse)
    add_file(data_dir, "asesoria", [(1, None, 7, "2024-03-01")])
    source_dir = Path(data_dir, "asesoria.parquet")
    shutil.copy(max(source_dir.iterdir()), source_dir / "año [2] 50%+.parquet")

    table = warehouse.table("running_fees")
    (ingestion,) = iter_pending_ingestions(
        table, data_dir, "asesoria", "fecha_registro"
    )
    new_rows_df = ingestion.rows(Stretch())
    with track_files_read(spark) as file_counts:
        assert values(new_rows_df, "honorario") == [7, 7]
    assert file_counts == [2]
    first_checkpoint, second_checkpoint = Path(table.folder, "_intakes").glob("*.json")
    assert first_checkpoint.stat().st_size == second_checkpoint.stat().st_size


def test_upsert_rejects_batch_overlapping_committed_batch(
    spark, small_sample, warehouse
):
    with stopping(after_commits=2), pytest.raises(SimulatedCrash):
        fee_history.fee_summary_upsert(spark, small_sample, warehouse=warehouse)
    with pytest.raises(ValueError, match="2024-06-01T00:00:00 overlaps .*2024-05-01"):
        fee_history.fee_summary_upsert(
            spark, small_sample, opening=datetime(2024, 6, 1), warehouse=warehouse
        )


def test_upsert_rejects_rewritten_extract(spark, extracts, warehouse):
    engagements = [(1, None, 10, "2024-03-01")]
    fee_history.fee_summary_upsert(
        spark, extracts(asesoria=engagements), warehouse=warehouse
    )
    with pytest.raises(ValueError, match="000.parquet was taken .* changed or gone"):
        fee_history.fee_summary_upsert(
            spark, extracts(asesoria=engagements), warehouse=warehouse
        )


def test_upsert_rejects_summary_with_untracked_source_files(
    spark, small_sample, warehouse
):
    warehouse.table("running_fees").replace(spark.range(1), Batch("by hand"))
    with pytest.raises(ValueError, match="not recorded"):
        fee_history.fee_summary_upsert(spark, small_sample, warehouse=warehouse)


def test_csv_export_overwrites_previous_files(spark, extracts, tmp_path):
    for products in ([(1, "a"), (2, "b")], [(2, "b"), (3, "c")]):
        data_dir = extracts(producto=products)
        deliveries.product_report_export(spark, data_dir, output_dir=str(tmp_path))
    files = (tmp_path / "products").rglob("*.csv")
    lines = [
        line
        for file in files
        for line in file.read_text(encoding="utf-8").splitlines()[1:]
    ]
    assert sorted(lines) == ["2,b,,,", "3,c,,,"]


def test_invoice_load_keeps_all_columns_and_overwrites_previous_load(
    spark, extracts, warehouse
):
    valid_invoice = (1, datetime(2024, 1, 1), "1-9", 100, 19, 119, 2)
    undated_invoice = (2, None, "1-9", 1, 1, 2, 3)
    for invoices in ([(8, *valid_invoice[1:]), (9,)], [valid_invoice, undated_invoice]):
        JOBS["invoice_validated_load"](
            spark, extracts(factura=invoices), warehouse=warehouse
        )
    reader_session = spark.newSession()
    assert values(reader_session.table("owner.invoices_accepted")) == [valid_invoice]
    assert values(reader_session.table("owner.invoices_quarantined")) == [
        (*undated_invoice, "no_date")
    ]


def test_loan_statistics_are_overwritten_on_rerun(spark, extracts, warehouse):
    for loans in ([(1, 1)], [(1, 5), (2, 5), (3, None), (4, -1)]):
        JOBS["loan_table_stats"](spark, extracts(prestamo=loans), warehouse=warehouse)
    stored_stats = values(spark.newSession().table("owner.loan_statistics"))
    assert len(stored_stats) == 6
    assert ("libroid", 4, 1, 2, -1, 5, None, None) in stored_stats


def test_source_reload_replaces_catalog_registrations(spark, empty, sample, warehouse):
    for data_dir in (empty, sample):
        counts_df = registration.source_tables_load(
            spark, data_dir, warehouse=warehouse
        )
        assert_same_as_sql(
            counts_df, check_sql(registration.source_tables_load), data_dir
        )
    assert spark.table("owner_sources.libro").schema == SCHEMAS["libro"]


def test_source_load_reports_null_and_duplicate_keys(spark, extracts):
    data_dir = extracts(libro=[(1, "a"), (1, "b"), (None,), (None,), (65,)])
    counts_df = registration.source_tables_load(spark, data_dir)
    assert ("libro", 5, 2, 2) in values(counts_df)


def test_library_aliases_reflect_current_source_rows(spark, extracts, warehouse):
    data_dir = extracts(libro=[(1, "a", [10, None])])
    for _ in range(2):
        registration.publish_library_aliases(spark, data_dir, warehouse=warehouse)
    add_file(data_dir, "libro", [(2, "b", [20])])
    copies_df = read_public(spark.newSession(), "library_ejemplar")
    assert to_multiset(copies_df) == {(10, 1): 1, (None, 1): 1, (20, 2): 1}


def test_pay_statements_are_stored_separately_from_source_tables(
    spark, small_sample, warehouse
):
    statements_df = pay_statement(spark, small_sample, warehouse=warehouse)
    assert to_multiset(spark.newSession().table("owner.pay_statement")) == to_multiset(
        statements_df
    )
    assert not spark.catalog.tableExists("owner.trabajador")


@pytest.mark.parametrize(
    "bad", [{"rate": None}, {"low": "few"}, {"high": ""}, {"as_of": None}]
)
def test_sales_run_rejects_invalid_parameter_before_writing(
    spark, small_sample, tmp_path, bad
):
    with pytest.raises(ValueError, match=next(iter(bad))):
        deliveries.sales_reports_run(
            spark, small_sample, output_dir=str(tmp_path), **bad
        )
    assert list(tmp_path.iterdir()) == []


def test_sales_rerun_overwrites_previous_output(spark, awkward, small_sample, tmp_path):
    for data_dir in (awkward, small_sample):
        counts_df = deliveries.sales_reports_run(
            spark, data_dir, output_dir=str(tmp_path)
        )
    assert_same_as_sql(counts_df, check_sql(deliveries.sales_reports_run), small_sample)
    exported_df = spark.read.parquet(str(tmp_path / "credit_standing"))
    assert_same_as_sql(exported_df, check_sql(JOBS["credit_standing"]), small_sample)


FORMATTED_COLUMNS = {
    "invoice_analysis": "net_text tax_text total_text",
    "invoice_amount_formats": "padded_text",
    "credit_standing": "standing",
    "stock_alerts": "cost_usd cost_pesos offer",
    "income_brackets": "rut",
    "branch_salary": "mean_text",
    "worker_roster": "rut salary",
    "cashier_sales": "rut sold_text commission_text",
    "worker_benefits": "rut salary health_bonus tenure_bonus",
    "recent_enrolments": "rut mean_year",
    "high_credit_cards": "rut credit_text bar_text",
    "cross_sector_fees": "bank_fees retail_fees total_fees",
    "bonus_load": "salary",
    "education_raise": "salary raise_amount new_salary",
}


def test_overflow_audit_counts_match_report_output(spark, any_extracts):
    expected = []
    for report, fields in FORMATTED_COLUMNS.items():
        report_table = (
            connect_duckdb(any_extracts)
            .sql(check_sql(JOBS[report]) or BONUS_SQL)
            .to_arrow_table()
        )
        for field in fields.split():
            overflow_count = sum(
                "###" in (text or "") for text in report_table[field].to_pylist()
            )
            expected.append((report, field, len(report_table), overflow_count))
    audit_df = field_overflow_audit(spark, any_extracts)
    assert "rangepartitioning" not in get_physical_plan(audit_df)
    assert sorted(values(audit_df)) == sorted(expected)


def test_overflow_audit_covers_all_overflowing_fields(awkward):
    for name, job in JOBS.items():
        if sql := check_sql(job):
            report_columns = (
                connect_duckdb(awkward).sql(sql).to_arrow_table().to_pydict()
            )
            overflowing_fields = {
                field
                for field, texts in report_columns.items()
                if "#####" in str(texts)
            }
            assert overflowing_fields <= set(
                FORMATTED_COLUMNS.get(name, "").split()
            ), name
