"""Tests for extracts, stored tables, exports and catalog entries."""

import csv
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import array, assert_true, col, struct

from pesoledger.jobs import JOBS, check_sql
from pesoledger.sources import footers, names
from pesoledger.sources.delivery import DelimitedExport
from pesoledger.sources.extracts import read_extract
from pesoledger.sources.schemas import LONG, SCHEMAS, TEXT, SchemaMismatch, make_schema
from pesoledger.sources.scratch import materialise, get_checkpoint_dir
from pesoledger.sources.tables import Batch
from pesoledger.sources.warehouse import Warehouse
from tests.stopping import SimulatedCrash, stopping
from tests.support import (
    add_file,
    assert_same_as_sql,
    to_multiset,
    create_df,
    index_by_key,
    values,
)


def ids(table):
    return sorted(values(table.read(), "id"))


def test_error_reports_missing_extract_column_or_nested_field(spark, tmp_path, empty):
    cards = array(struct(col("saldo").alias("cupo_disp_compra")))
    invalid_df = (
        read_extract(spark, empty, "cliente").withColumn("tarjetas", cards).drop("mail")
    )
    invalid_df.write.parquet(str(tmp_path / "cliente.parquet"))
    expected_error = (
        r"cliente.mail is missing; cliente.tarjetas\[\].fecha_solic_tarjeta is missing"
    )
    with pytest.raises(SchemaMismatch, match=expected_error):
        read_extract(spark, str(tmp_path), "cliente")
    with pytest.raises(FileNotFoundError, match="libro"):
        read_extract(spark, str(tmp_path), "libro")


def test_type_mismatch_is_reported_on_register_and_read(spark, tmp_path, warehouse):
    invalid_df = create_df(
        spark,
        "cod_empresa string, nomempresa string, cod_sector int",
        [("1", "Sur", 3)],
    )
    invalid_df.write.parquet(str(tmp_path / "empresa.parquet"))
    with pytest.raises(
        SchemaMismatch, match="empresa.cod_empresa is string, not bigint"
    ):
        warehouse.register_extract(str(tmp_path), "empresa")
    with pytest.raises(
        SchemaMismatch, match="empresa.cod_empresa is string, not bigint"
    ):
        read_extract(spark, str(tmp_path), "empresa")


@pytest.mark.parametrize("sound_files", [1, footers.MAX_INDIVIDUAL_FILE_LOOKUPS + 3])
@pytest.mark.parametrize(
    ("sector", "complaint"),
    [({}, "is missing"), ({"cod_sector": ["3"]}, "is string, not int")],
)
def test_validates_schema_of_every_extract_file(
    spark, extracts, sound_files, sector, complaint
):
    data_dir = extracts(empresa=[(0, "Sur", 3)])
    for company_id in range(1, sound_files):
        add_file(data_dir, "empresa", [(company_id, "Sur", 3)])
    assert read_extract(spark, data_dir, "empresa").count() == sound_files

    invalid_table = pa.table({"cod_empresa": [99], "nomempresa": ["Norte"], **sector})
    pq.write_table(invalid_table, f"{data_dir}/empresa.parquet/late [1] 50%.parquet")
    for job in ("source_tables_load", "cross_sector_fees"):
        with pytest.raises(
            SchemaMismatch, match=rf"empresa.cod_sector {complaint} in .*late \[1"
        ):
            JOBS[job](spark, data_dir)


def test_overwritten_file_in_partition_is_revalidated(spark, tmp_path):
    companies = create_df(
        spark, "cod_empresa long, nomempresa string, cod_sector int", [(1, "Sur", 3)]
    )
    companies.write.parquet(str(tmp_path / "empresa.parquet"), partitionBy="cod_sector")
    assert values(read_extract(spark, str(tmp_path), "empresa")) == [(1, "Sur", 3)]
    new_file = tmp_path / "empresa.parquet" / "cod_sector=3" / "z.parquet"
    pq.write_table(pa.table({"cod_empresa": [2], "nomempresa": ["Norte"]}), new_file)
    assert read_extract(spark, str(tmp_path), "empresa").count() == 2
    pq.write_table(pa.table({"cod_empresa": [2]}), new_file)
    with pytest.raises(
        SchemaMismatch, match="empresa.nomempresa is missing in .*z.parquet"
    ):
        read_extract(spark, str(tmp_path), "empresa")


def test_narrower_types_are_widened(spark, tmp_path):
    schema = """id_profesional int, cod_empresa int, honorario decimal(9,0), fin_asesoria date,
        fecha_registro date"""
    narrow_df = create_df(spark, schema, [(1, 2, 30, date(2024, 3, 1), None)])
    narrow_df.write.parquet(str(tmp_path / "asesoria.parquet"))
    engagements = read_extract(spark, str(tmp_path), "asesoria")
    assert values(engagements) == [(1, 2, 30, datetime(2024, 3, 1), None)]


def test_extract_allows_extra_and_reordered_columns(spark, tmp_path):
    schema = "extra int, cod_sector int, NOMEMPRESA string, cod_empresa long"
    create_df(spark, schema, [(0, 3, "Sur", 1)]).write.parquet(
        str(tmp_path / "empresa.parquet")
    )
    companies = read_extract(spark, str(tmp_path), "empresa")
    assert companies.schema == SCHEMAS["empresa"]
    assert values(companies) == [(1, "Sur", 3)]


@pytest.fixture(scope="module")
def orc_namespace(spark, awkward):
    spark.sql("CREATE DATABASE lake")
    for table in SCHEMAS:
        read_extract(spark, awkward, table).write.saveAsTable(f"lake.{table}", "orc")
    return "catalog:lake"


@pytest.mark.parametrize(
    "name",
    ["worker_benefits", "late_fines", "pay_statement", "stream_ticket_commissions"],
)
def test_job_reads_extracts_from_orc_catalog_tables(
    spark, awkward, orc_namespace, name
):
    assert_same_as_sql(JOBS[name](spark, orc_namespace), check_sql(JOBS[name]), awkward)


def test_job_reads_dataframe_from_global_temp_view(spark, awkward):
    cash_invoices = read_extract(spark, awkward, "factura").filter("codpago = 1")
    cash_invoices.createOrReplaceGlobalTempView("factura")
    result = JOBS["invoice_analysis"](spark, "catalog:global_temp")
    assert set(values(result, "payment")) == {"EFECTIVO"}


def test_materialise_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark)
    assert checkpoint_dir == spark.conf.get("spark.checkpoint.dir", checkpoint_dir)
    assert all(
        checkpoint_dir.removeprefix("file:") in f
        for f in materialise(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://somewhere:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, warehouse):
    table = warehouse.table("t")
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.select((col("id") + 10).alias("id")))
    assert ids(warehouse.table("t")) == [10, 11]
    assert sorted(values(snapshot_df)) == [0, 1]


def test_failed_or_uncommitted_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("t")
    table.replace(spark.range(2))
    table.draft_replace(spark.range(5))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).filter(assert_true(col("id") < 8).isNull()), Batch("b")
        )

    reopened = warehouse.table("t")
    assert ids(reopened) == [0, 1]
    assert not reopened.has_taken(Batch("b"))
    assert reopened.unused_folders()
    assert set(reopened.unused_folders()).isdisjoint(reopened.locations)


def test_stale_writer_cannot_commit(spark, warehouse):
    first_writer = warehouse.table("t")
    stale_writer = warehouse.table("t")
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.replace(spark.range(2))
    assert ids(warehouse.table("t")) == [0]


def test_table_opens_at_latest_commit(spark, warehouse):
    table = warehouse.table("t").create(make_schema(id=LONG))
    for batch_id in range(9):
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1),
            Batch("feed", batch_id),
        )
        assert warehouse.table("t").version == table.version
    table.append(spark.range(100), Batch("feed", 4))
    assert ids(table) == list(range(9))


def test_reading_table_without_commits_raises(warehouse):
    with pytest.raises(FileNotFoundError, match="no table has been committed"):
        warehouse.table("t").read()


def test_inserts_match_columns_by_name(spark, warehouse):
    table = warehouse.table("t").create(make_schema(id=LONG, note=TEXT, name=TEXT))
    assert values(table.read()) == []
    table.append(create_df(spark, "name string, id int", [("a", 1)]))
    assert values(table.read()) == [(1, None, "a")]
    with pytest.raises(SchemaMismatch, match="no column colour"):
        table.append(create_df(spark, "id long, colour string", [(2, "red")]))


def test_generated_ids_keep_increasing_after_empty_load_and_truncate(spark, warehouse):
    ids_per_load = []
    for row_count in (20, 0, 20):
        table = warehouse.table("t").create(make_schema(num=LONG, id=LONG))
        table.commit(
            table.draft_insert(spark.range(row_count), truncate=True, number_into="num")
        )
        ids_per_load.append(set(values(table.read(), "num")))
    assert [len(generated_ids) for generated_ids in ids_per_load] == [20, 0, 20]
    assert 0 < min(ids_per_load[0]) <= max(ids_per_load[0]) < min(ids_per_load[2])


def test_partition_overwrite_replaces_or_clears_only_target_partitions(
    spark, warehouse
):
    table = warehouse.table("t")
    partition_key = (col("id") % 3).cast("string")
    table.replace_parts(spark.range(6), partition_key)
    untouched_files = table.read(["2"]).inputFiles()
    table.replace_parts(spark.range(30, 31), partition_key, replacing=["0", "1"])
    assert ids(table) == [2, 5, 30]
    assert table.read(["2"]).inputFiles() == untouched_files
    with pytest.raises(ValueError, match="not being replaced"):
        table.replace_parts(spark.range(3), partition_key, replacing=["0"])
    table.replace(table.read())
    with pytest.raises(ValueError, match="not stored by part"):
        table.replace_parts(spark.range(1), partition_key, replacing=["0"])


# Synthetic strings that exercise CSV quoting, escaping, encoding and null handling.
EDGE_CASE_STRINGS = st.text('a"\\,;\n\r\t #ñ😀\0\ufeff', max_size=8) | st.sampled_from(
    ["null", '""', "\\N"]
)


@given(texts=st.lists(st.none() | EDGE_CASE_STRINGS, min_size=30, max_size=60))
def test_exported_text_round_trips(spark, tmp_path_factory, texts):
    texts = [*texts, "long, " * 50_000]
    export = DelimitedExport(spark, str(tmp_path_factory.mktemp("export")), "report")
    export.replace(create_df(spark, "id int, text string", list(enumerate(texts))))
    assert index_by_key(export.read(), "id", "text") == {
        n: text or None for n, text in enumerate(texts)
    }


def test_export_writes_standard_csv_with_header(spark, tmp_path):
    export = DelimitedExport(spark, str(tmp_path), "report")
    export.replace(
        create_df(spark, "a string, b int", [('x, "y"\nz', 1)]).toDF(
            "Año", "Precio unit."
        )
    )
    (file,) = Path(export.location).glob("*.csv")
    with file.open(encoding="utf-8", newline="") as csv_file:
        assert list(csv.reader(csv_file)) == [
            ["Año", "Precio unit."],
            ['x, "y"\nz', "1"],
        ]


@pytest.mark.parametrize(
    "content", ["id,n\nsix,1\n", "id,n\n1\n", "id,n\n1,2,3\n", "n,id\n1,2\n"]
)
def test_reading_malformed_export_raises(spark, tmp_path, content):
    export = DelimitedExport(spark, str(tmp_path), "report")
    export.replace(create_df(spark, "id int, n int", [(1, 2)]))
    # Add a deliberately malformed CSV file to the export.
    Path(export.location, "damaged.csv").write_text(content)
    with pytest.raises((PySparkException, Py4JJavaError), match="damaged.csv"):
        export.read().collect()


def test_export_does_not_overwrite_unrelated_directory(spark, tmp_path):
    (tmp_path / "report").mkdir()
    (tmp_path / "report" / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="not an earlier delivery"):
        DelimitedExport(spark, str(tmp_path), "report").replace(spark.range(1))
    assert [path.name for path in tmp_path.rglob("*")] == ["report", "notes.txt"]


def test_catalog_table_reflects_every_commit_in_new_session(spark, warehouse):
    def read_from_catalog():
        return sorted(values(spark.newSession().table("owner.grown")))

    table = warehouse.table("grown").create(make_schema(id=LONG))
    assert read_from_catalog() == []
    for expected in ([0], [0, 0]):
        table.append(spark.range(1))
        assert read_from_catalog() == expected
    table.replace_parts(spark.range(3), col("id").cast("string"))
    assert read_from_catalog() == [0, 1, 2]
    table.replace(spark.range(5, 6))
    assert read_from_catalog() == [5]


def test_opening_table_syncs_stale_catalog_entry(spark, warehouse):
    warehouse.rebuild("missed", spark.range(1))
    with stopping(after_commits=1), pytest.raises(SimulatedCrash):
        warehouse.rebuild("missed", spark.range(2))
    assert warehouse.read("missed").count() == 1
    warehouse.table("missed")
    assert warehouse.read("missed").count() == 2


def test_rebuild_with_same_schema_does_not_drop_catalog_entry(spark, warehouse):
    warehouse.rebuild("steady", spark.range(1))
    with patch.object(spark, "sql", wraps=spark.sql) as sql_spy:
        assert warehouse.rebuild("steady", spark.range(2)).count() == 2
    assert not any("DROP" in call.args[0] for call in sql_spy.call_args_list)


def test_private_and_public_views_survive_rebuild_with_new_schema(spark, warehouse):
    warehouse.rebuild("t", spark.range(2))
    names.publish_private(spark, "mine", warehouse.qualified("t"))
    warehouse.publish("ours", warehouse.qualified("t"))
    warehouse.rebuild("t", create_df(spark, "id long, note string", [(7, "new")]))

    reader_session = spark.newSession()
    assert values(spark.table("mine"), "id") == [7]
    assert values(names.read_public(reader_session, "ours"), "id") == [7]
    with pytest.raises(AnalysisException):
        reader_session.table("mine")


def test_reader_session_inherits_config_but_not_temp_views(spark, configure):
    configure("spark.sql.shuffle.partitions", 13)
    spark.range(1).createOrReplaceTempView("mine")
    reader_session = names.create_reader_session(spark)
    assert reader_session.conf.get("spark.sql.shuffle.partitions") == "13"
    assert not reader_session.catalog.tableExists("mine")


def test_existing_reader_session_sees_each_rebuild(spark, warehouse):
    reader_session = spark.newSession()
    for row_count in (1, 2):
        warehouse.rebuild("t", spark.range(row_count))
        warehouse.publish("ours", warehouse.qualified("t"))
        assert names.read_public(reader_session, "ours").count() == row_count


def test_dropping_views_is_idempotent(spark, warehouse):
    warehouse.publish("brief", warehouse.create_view("v", "SELECT 1 AS id"))
    for _ in range(2):
        warehouse.drop_names("brief")
        warehouse.drop_view("v")
    with pytest.raises(AnalysisException):
        names.read_public(spark, "brief")


def test_rebuild_does_not_drop_existing_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("default.precious")
    with pytest.raises(ValueError, match="not an external table"):
        Warehouse(spark, str(tmp_path), "default").rebuild("precious", spark.range(1))
    assert spark.table("default.precious").count() == 3


def test_warehouse_path_supports_special_characters(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "the owner's año 100%"), "quoting")
    df = create_df(spark, "id int, kind int", [(1, 1), (2, None)])
    assert to_multiset(warehouse.rebuild("t", df, partition_by="kind")) == to_multiset(
        df
    )
    assert to_multiset(warehouse.rebuild_bucketed("b", df, "id", 2)) == to_multiset(df)
    warehouse.table("p").replace_parts(df, col("id").cast("string"))
    assert to_multiset(warehouse.read("p")) == to_multiset(df)
