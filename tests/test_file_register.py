"""Extract files are validated once on any filesystem, and irrelevant files are skipped on read."""

import json
import shutil
from datetime import date, datetime
from pathlib import Path
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from pesoledger.functions.dates import Period
from pesoledger.jobs import JOBS, check_sql
from pesoledger.plans.engagement_intake import engagement_intake
from pesoledger.reports.lookups import BY_DUE_DATE
from pesoledger.sources import arrivals, footers, register
from pesoledger.sources.catalog import describe, refresh_and_read
from pesoledger.sources.conformity import flatten_field_types
from pesoledger.sources.extracts import check_extract, read_extract, read_period
from pesoledger.sources.files import HadoopFileSystem
from pesoledger.sources.register import REGISTRY_DIR_SETTING
from pesoledger.sources.schemas import SCHEMAS, SchemaMismatch
from tests.awkward import generate_edge_case_tables
from tests.cases import CODES, make_worker
from tests.stopping import SimulatedCrash, stopping
from tests.support import (
    add_file,
    assert_same_as_sql,
    track_files_read,
    index_by_key,
    track_rows_scanned,
    values,
)

APRIL = Period.month(2024, 4)


@pytest.fixture
def monthly(extracts):
    """Write one engagement file per month of 2024. June's includes a late-arriving April row."""

    def write_monthly_files(months=range(1, 13)):
        data_dir = extracts(
            catalogo=CODES, trabajador=[make_worker(1)], empresa=[(1, "Sur")]
        )
        for month in months:
            end_times = [datetime(2024, month, day) for day in (1, 28)]
            end_times += (
                [datetime(2024, 4, 30, 23, 59, 59, 999_999)] if month == 6 else [None]
            )
            add_file(
                data_dir, "asesoria", [(1, 1, 100, end_time) for end_time in end_times]
            )
        return data_dir

    return write_monthly_files


@pytest.fixture
def footers_read(monkeypatch):
    """Track file names for all footer requests and, separately, for single-file footer reads."""
    file_names = {"all": [], "singly": []}
    original_footers = footers.FileListing.footers
    original_footer_of = footers.footer_of

    def spy_footers(listing, files):
        file_names["all"] += [Path(unquote(uri)).name for uri in values(files, "uri")]
        return original_footers(listing, files)

    def spy_footer_of(spark, location):
        file_names["singly"].append(Path(location).name)
        return original_footer_of(spark, location)

    monkeypatch.setattr(footers.FileListing, "footers", spy_footers)
    monkeypatch.setattr(footers, "footer_of", spy_footer_of)
    return file_names


@pytest.fixture(params=["file", "viewfs", "beyond Arrow"])
def reach(request, spark, tmp_path_factory, monkeypatch):
    """Map a local directory to a plain path, a ViewFS URI, or a URI only Spark can read."""
    root = tmp_path_factory.getbasetemp()
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.far.link./data", root.as_uri()
    )
    if request.param == "file":
        return str
    if request.param == "beyond Arrow":
        monkeypatch.setattr(
            HadoopFileSystem, "mount", lambda _, location: (location, location)
        )
    return lambda local_dir: f"viewfs://far/data/{Path(local_dir).relative_to(root)}"


def add_file_without_column(data_dir, table, column, file_name="late [1] 50%.parquet"):
    table_dir = Path(data_dir, f"{table}.parquet")
    arrow_table = pq.read_table(max(table_dir.glob("0*.parquet")))
    pq.write_table(arrow_table.drop_columns(column), table_dir / file_name)
    return table_dir / file_name


def test_each_footer_is_read_once_on_executors(spark, monthly, footers_read, reach):
    data_dir = monthly()
    for _ in range(2):
        assert (
            read_extract(spark.newSession(), reach(data_dir), "asesoria").count() == 36
        )
    assert sorted(footers_read["all"]) == [
        f"{index:03d}.parquet" for index in range(13)
    ]
    assert footers_read["singly"] == []

    late_file = add_file_without_column(data_dir, "asesoria", "honorario")
    for _ in range(2):
        with pytest.raises(
            SchemaMismatch, match=r"asesoria.honorario is missing in .*late \[1"
        ):
            read_extract(spark, reach(data_dir), "asesoria")
    shutil.copy(late_file.with_name("001.parquet"), late_file)
    assert read_extract(spark, reach(data_dir), "asesoria").count() == 39
    assert footers_read["all"][13:] == [late_file.name] * 2


def test_intake_reports_each_invalid_file(
    spark, monthly, warehouse, reach, monkeypatch
):
    data_dir = monthly()
    invalid_file = add_file_without_column(
        data_dir, "asesoria", ["cod_empresa", "honorario"], "a+b ñ.parquet"
    )
    # Synthetic files, deliberately corrupted for the test.
    invalid_file.with_name("cut.parquet").write_bytes(invalid_file.read_bytes()[:-5])
    invalid_file.with_name("tiny.parquet").write_bytes(b"no")
    invalid_file.with_name("large.parquet").write_bytes(b"\xff" * 9000 + b"PAR1")
    monkeypatch.setattr(footers, "MAX_FETCHED_BYTES", 5000)
    report_df = engagement_intake(spark, reach(data_dir), warehouse=warehouse)
    assert index_by_key(
        report_df.filter("problem IS NOT NULL"), "delivery", "missing_column"
    ) == {
        "a+b ñ": "cod_empresa, honorario",
        **dict.fromkeys(["cut", "tiny", "large"]),
    }
    assert values(
        spark.newSession().table("public.company_loyalty"), "engagements"
    ) == [36]


@pytest.mark.parametrize("reach", ["viewfs"], indirect=True)
def test_viewfs_avoids_file_fetches_and_single_footer_reads(
    spark, monthly, tmp_path, footers_read, reach, monkeypatch
):
    data_dir = shutil.copytree(monthly(), tmp_path / "the año 100%")
    monkeypatch.setattr(footers, "MAX_FETCHED_BYTES", 0)
    assert (
        read_period(spark, reach(data_dir), "asesoria", "fin_asesoria", APRIL).count()
        == 3
    )
    assert (len(footers_read["all"]), footers_read["singly"]) == (13, [])


def test_validation_ignores_different_file_with_same_name_at_mount_target(
    spark, monthly, tmp_path, monkeypatch
):
    data_dir = monthly()
    mount_target = shutil.copytree(
        Path(data_dir, "asesoria.parquet"), tmp_path / "hidden"
    )
    add_file_without_column(data_dir, "asesoria", "honorario", "005.parquet")
    monkeypatch.setattr(
        HadoopFileSystem,
        "mount",
        lambda _, location: (f"file:{location}", mount_target.as_uri()),
    )
    with pytest.raises(SchemaMismatch, match="honorario is missing in .*005.parquet"):
        check_extract(spark, data_dir, "asesoria")


def test_deleted_registry_is_rebuilt(spark, monthly, tmp_path, footers_read):
    session, data_dir = spark.newSession(), monthly()
    session.conf.set(REGISTRY_DIR_SETTING, str(tmp_path))
    for _ in range(2):
        assert (
            read_period(session, data_dir, "asesoria", "fin_asesoria", APRIL).count()
            == 3
        )
        (version_dir,) = tmp_path.glob("asesoria-*/v*")
        shutil.rmtree(version_dir)
    assert len(footers_read["all"]) == 26


def test_footer_types_match_spark_inferred_schema(spark, tmp_path):
    dtypes = [
        pa.int8(),
        pa.uint16(),
        pa.int64(),
        pa.large_string(),
        pa.binary(),
        pa.date32(),
    ]
    dtypes += [
        pa.decimal128(9, 2),
        pa.timestamp("ms"),
        pa.timestamp("us", "UTC"),
        pa.float64(),
    ]
    dtypes += [
        pa.large_list(pa.struct({"Inner": pa.int32()})),
        pa.dictionary(pa.int8(), pa.utf8()),
    ]
    path = str(tmp_path / "types.parquet")
    pq.write_table(
        pa.table(
            {f"C{index}": pa.nulls(1, dtype) for index, dtype in enumerate(dtypes)}
        ),
        path,
    )
    footer = footers.footer_of(spark, path)
    assert json.loads(footer["fields"]) == flatten_field_types(
        spark.read.parquet(path).schema
    )
    assert footer["ranges"] == dict.fromkeys(
        ["c5", "c7", "c8"], {"least": None, "greatest": None}
    )


@pytest.mark.parametrize(
    "months", [range(3, 8), range(1, 13)], ids=["few files", "many files"]
)
def test_monthly_summary_reads_only_files_overlapping_april(
    spark, monthly, reach, months
):
    data_dir = monthly(months)
    job = JOBS["monthly_fee_summary"]
    Path(data_dir, "asesoria.parquet", "still uploading").touch()
    check_extract(spark, reach(data_dir), "asesoria")
    with track_files_read(spark) as files_read:
        summary_df = job(spark, reach(data_dir))
    assert max(files_read) == 2
    assert assert_same_as_sql(summary_df, check_sql(job), data_dir) == 1
    assert values(summary_df, "engagements") == [3]


@pytest.mark.parametrize(
    "months", [range(3, 8), range(1, 13)], ids=["few files", "many files"]
)
def test_catalog_extract_skips_and_validates_files(spark, monthly, warehouse, months):
    def read_april():
        return read_period(
            spark, "catalog:owner_sources", "asesoria", "fin_asesoria", APRIL
        )

    data_dir = monthly(months)
    warehouse.register_extract(data_dir, "asesoria")
    april_df = read_april()
    with track_files_read(spark) as files_read:
        assert len(april_df.collect()) == 3
    assert files_read == [2]
    add_file_without_column(data_dir, "asesoria", "fin_asesoria", "late.parquet")
    with pytest.raises(
        SchemaMismatch, match="fin_asesoria is missing in .*late.parquet"
    ):
        read_april()


@pytest.mark.parametrize(
    "months", [range(3, 8), range(1, 13)], ids=["few files", "many files"]
)
def test_period_view_skips_files_until_modified(spark, monthly, warehouse, months):
    def count_rows_and_files_read():
        df = spark.newSession().table(view)
        with track_files_read(spark) as files_read:
            rows = df.collect()
        return len(rows), *files_read

    data_dir = monthly(months)
    table_dir = Path(data_dir, "asesoria.parquet")
    view = warehouse.guarded_period(data_dir, "asesoria", "fin_asesoria", APRIL)
    assert view == "owner_guarded.asesoria_fin_asesoria_20240401_20240501"
    assert count_rows_and_files_read() == (3, 2)

    add_file(data_dir, "asesoria", [(1, 1, 5, "2024-04-10"), (1, 1, 5, "2024-05-01")])
    assert count_rows_and_files_read() == (4, 3)
    # Overwrite an earlier month's file with April's rows, keeping the same name and size.
    skipped_file = table_dir / "001.parquet"
    april_file = table_dir / f"{months.index(4) + 1:03d}.parquet"
    assert skipped_file.stat().st_size == april_file.stat().st_size
    shutil.copy(april_file, skipped_file)
    assert count_rows_and_files_read() == (6, 4)

    add_file_without_column(data_dir, "asesoria", "fin_asesoria", "late.parquet")
    with pytest.raises(
        PySparkException, match="fin_asesoria is missing in .*late.parquet"
    ):
        count_rows_and_files_read()


def test_period_view_reads_files_beyond_skip_limit(
    spark, monthly, warehouse, monkeypatch
):
    monkeypatch.setattr(register, "MAX_SKIPPED_FILES", 4)
    april_df = spark.table(
        warehouse.guarded_period(monthly(), "asesoria", "fin_asesoria", APRIL)
    )
    with track_files_read(spark) as files_read:
        assert len(april_df.collect()) == 3
    assert files_read == [13 - 4]


@pytest.mark.parametrize(
    ("name", "time"),
    [("late_fines", "fecha_termino"), ("book_utilisation", "fecha_inicio")],
)
def test_library_reports_read_only_loan_files_for_report_year(
    spark, sample, tmp_path, warehouse, name, time
):
    for table in SCHEMAS.keys() - {"prestamo"}:
        (tmp_path / f"{table}.parquet").symlink_to(f"{sample}/{table}.parquet")
    (table_dir := tmp_path / "prestamo.parquet").mkdir()
    loans = pq.read_table(f"{sample}/prestamo.parquet").sort_by(time).combine_chunks()
    files_in_year = 0
    for index, batch in enumerate(loans.to_batches(len(loans) // 40)):
        pq.write_table(pa.table(batch), table_dir / f"{index:03d}.parquet")
        files_in_year += 2023 in pc.year(batch[time]).to_pylist()

    job = JOBS[name]
    with track_files_read(spark) as files_read:
        report_df = job(spark, str(tmp_path), warehouse=warehouse)
        assert assert_same_as_sql(report_df, check_sql(job), str(tmp_path)) > 0
    assert max(files_read) == files_in_year < 20


@pytest.mark.parametrize(
    "writing",
    [
        {"write_statistics": False},
        {"use_deprecated_int96_timestamps": True},
        {"row_group_size": 1},
    ],
)
def test_file_skipping_works_across_parquet_writer_options(spark, monthly, writing):
    data_dir = monthly()
    for path in Path(data_dir, "asesoria.parquet").iterdir():
        pq.write_table(pq.read_table(path), path, **writing)
    april_df = read_period(spark, data_dir, "asesoria", "fin_asesoria", APRIL)
    with track_files_read(spark) as files_read:
        assert len(april_df.collect()) == 3
    assert files_read == [2]


def test_file_skipping_treats_dates_as_midnight_timestamps(spark, extracts):
    data_dir = extracts()
    template = pq.read_table(f"{data_dir}/factura.parquet")
    for day in (date(2024, 3, 31), date(2024, 4, 1), date(2024, 5, 1)):
        columns = {field.name: pa.nulls(1, field.type) for field in template.schema}
        pq.write_table(
            pa.table(columns | {"fecha": [day]}), f"{data_dir}/factura.parquet/{day}.pq"
        )
    with track_files_read(spark) as files_read:
        timestamps = values(
            read_period(spark, data_dir, "factura", "fecha", APRIL), "fecha"
        )
    assert (timestamps, files_read) == ([datetime(2024, 4, 1)], [1])


@pytest.mark.parametrize(
    ("name", "view", "table", "column"),
    [
        ("company_loyalty", "public.company_loyalty", "asesoria", "cod_empresa"),
        ("company_loyalty", "public.company_loyalty", "asesoria", "honorario"),
        ("company_loyalty", "public.company_loyalty", "empresa", "nomempresa"),
        ("late_fines", "public.late_fines", "prestamo", "fecha_entrega"),
        ("late_fines", "public.late_fines", "cliente", "carreraid"),
        (
            "education_raise",
            "owner.education_raise",
            "trabajador",
            "asignacion_familiar",
        ),
    ],
)
def test_view_fails_on_late_arriving_file_with_missing_column(
    spark, extracts, warehouse, name, view, table, column
):
    data_dir = extracts(**generate_edge_case_tables(seed=4))
    JOBS[name](spark, data_dir, warehouse=warehouse)
    add_file_without_column(data_dir, table, column, "late.parquet")
    error_pattern = f"{table}.{column}.* is missing in .*late.parquet"
    with pytest.raises(SchemaMismatch, match=error_pattern):
        refresh_and_read(spark, view)
    with pytest.raises(PySparkException, match=error_pattern):
        spark.newSession().table(view).collect()


def test_guarded_view_preserves_partition_pruning(spark, sample, tmp_path, warehouse):
    data_dir = tmp_path / "the año 100%"
    job = JOBS["late_fines"]
    loans_df = BY_DUE_DATE.arrange(read_extract(spark, sample, "prestamo"))
    loans_df.write.parquet(
        f"{data_dir}/prestamo.parquet", partitionBy=BY_DUE_DATE.folder_column
    )
    for table, partition_column in {
        "cliente": "carreraid",
        "libro": None,
        "catalogo": "tabla",
    }.items():
        df = read_extract(spark, sample, table)
        df.write.parquet(f"{data_dir}/{table}.parquet", partitionBy=partition_column)
    job(spark, str(data_dir), warehouse=warehouse)
    fines_df = refresh_and_read(spark.newSession(), "public.late_fines")
    assert (
        assert_same_as_sql(fines_df.orderBy("prestamoid"), check_sql(job), sample) > 0
    )
    with track_rows_scanned(spark) as rows_scanned:
        fines_df.collect()
    assert max(rows_scanned) < 0.3 * loans_df.count()


def test_intake_rejects_invalid_file_until_fixed(
    spark, monthly, warehouse, footers_read
):
    def read_engagement_counts():
        return values(
            refresh_and_read(reader_session, "public.company_loyalty"), "engagements"
        )

    data_dir = monthly(range(3, 6))
    reader_session = spark.newSession()
    engagement_intake(spark, data_dir, warehouse=warehouse)
    original_metadata = describe(spark, "owner.company_loyalty")
    late_file = add_file_without_column(
        data_dir, "asesoria", "cod_empresa", "late.parquet"
    )
    original_contents = {path: path.read_bytes() for path in late_file.parent.iterdir()}
    with pytest.raises(
        SchemaMismatch, match="cod_empresa is missing in .*late.parquet"
    ):
        read_engagement_counts()

    report_df = engagement_intake(spark, data_dir, warehouse=warehouse).drop("problem")
    assert sorted(values(report_df)) == [
        ("000", 1, None, 0, None, None, False, 0),
        ("001", 1, None, 3, datetime(2024, 3, 1), datetime(2024, 3, 28), False, 0),
        ("002", 1, None, 3, datetime(2024, 4, 1), datetime(2024, 4, 28), True, 200),
        ("003", 1, None, 3, datetime(2024, 5, 1), datetime(2024, 5, 28), False, 0),
        ("late", 2, "cod_empresa", None, None, None, None, None),
    ]
    assert read_engagement_counts() == [9]
    assert {
        path: path.read_bytes() for path in late_file.parent.iterdir()
    } == original_contents

    shutil.copy(late_file.with_name("002.parquet"), late_file)
    assert read_engagement_counts() == [12]
    report_df = engagement_intake(spark, data_dir, month=3, warehouse=warehouse)
    assert index_by_key(report_df, "delivery", "intake_run", "month_fees")["late"] == (
        3,
        0,
    )
    assert [name for name in footers_read["all"] if name != late_file.name].count(
        "002.parquet"
    ) == 1
    assert describe(spark, "owner.company_loyalty") == original_metadata

    april_df = arrivals.DeliveryTracker(warehouse, data_dir, "asesoria").read_period(
        "fin_asesoria", APRIL
    )
    with track_files_read(spark) as files_read:
        assert sorted(values(april_df, "delivery")) == ["002", "002", "late", "late"]
    assert files_read == [2]


def test_intake_recovers_on_rerun_after_crash(spark, monthly, warehouse):
    data_dir = monthly([4])
    add_file_without_column(data_dir, "asesoria", "honorario", "late.parquet")
    with stopping(after_commits=0), pytest.raises(SimulatedCrash):
        engagement_intake(spark, data_dir, warehouse=warehouse)
    report_df = engagement_intake(spark, data_dir, warehouse=warehouse)
    assert index_by_key(report_df, "delivery", "intake_run", "row_count")["late"] == (
        1,
        None,
    )
    assert read_extract(spark, "catalog:owner_accepted", "asesoria").count() == 3


def test_intake_fails_when_rejected_files_exceed_limit(
    spark, monthly, warehouse, monkeypatch
):
    data_dir = monthly([4])
    add_file_without_column(data_dir, "asesoria", "honorario")
    monkeypatch.setattr(arrivals, "MAX_REJECTED_FILES", 0)
    with pytest.raises(
        SchemaMismatch, match="faulty files: asesoria.honorario is missing"
    ):
        engagement_intake(spark, data_dir, warehouse=warehouse)
    assert not warehouse.table("files/asesoria").exists
