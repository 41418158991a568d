"""Incremental, sequentially numbered loads into the append-only ticket ledger."""

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from pesoledger.functions.money import sum_or_zero
from pesoledger.operators.stacking import union_with_label
from pesoledger.sources.intake import (
    Ingestion,
    Stretch,
    iter_pending_ingestions,
    stretches,
)
from pesoledger.sources.schemas import AMOUNT, INT, LONG, TEXT, make_schema
from pesoledger.sources.scratch import materialise
from pesoledger.sources.tables import Batch, StoredTable
from pesoledger.sources.warehouse import Warehouse

LEDGER = "ticket_ledger"
LEDGER_SCHEMA = make_schema(
    num=LONG,
    load_no=INT,
    nro_ticket=LONG,
    numrut_t=LONG,
    monto_ticket=AMOUNT,
    remark=TEXT,
)


def get_or_create_ledger(warehouse: Warehouse) -> StoredTable:
    """Return the ledger table, creating an empty one if it does not exist."""
    return warehouse.table(LEDGER).create(LEDGER_SCHEMA)


def append_load(table: StoredTable, batch: Batch, df: DataFrame) -> None:
    """Append ``df`` by column name as the next load, with row numbers above all existing ones.

    Idempotent: appending an already committed batch is a no-op.
    """
    load_no = len(table.version.batches) + 1
    table.append(df.withColumn("load_no", lit(load_no)), batch, number_into="num")


def compute_load_totals(ledger_df: DataFrame) -> DataFrame:
    """Compute the control totals of each load in the ledger."""
    return ledger_df.groupBy("load_no").agg(
        count("*").alias("tickets"),
        count_distinct("numrut_t").alias("sellers"),
        sum_or_zero("monto_ticket").alias("sold"),
        F.min("num").alias("first_num"),
        F.max("num").alias("last_num"),
    )


def ticket_ledger_append(
    spark: SparkSession,
    data_dir: str,
    *,
    cutover: datetime = datetime(2025, 1, 1),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Append the ticket files that have arrived since the last run as the ledger's next load.

    The first run makes two loads: tickets sold before ``cutover``, then all the others. The last
    load is submitted twice to simulate a scheduler retry after a lost acknowledgement.
    """
    table = get_or_create_ledger(warehouse or Warehouse.scratch(spark))
    for ingestion in _get_pending_ingestions(table, data_dir):
        loads = stretches([cutover] if ingestion.number == 1 else [])
        _append_all(ingestion, [*loads, loads[-1]])
    return table.read()


def ticket_ledger_compaction(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = 2024,
    file_bytes: int = 256 * 2**20,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Compact the ledger's small files and return each load's control totals before and after.

    Pending tickets sold before ``year`` and in each of its quarters are loaded before compaction.
    Afterwards, the last quarter is replayed (a no-op) and the remaining tickets are loaded.
    Superseded files are deleted if this run wrote them. Those from earlier runs are listed with
    their size in bytes in ``ticket_ledger_leftovers``, for the retention job.
    """
    if file_bytes < 1:
        raise ValueError(f"file_bytes must be positive, got {file_bytes}")
    warehouse = warehouse or Warehouse.scratch(spark)
    table = get_or_create_ledger(warehouse)
    quarter_starts = [datetime(year, month, 1) for month in (1, 4, 7, 10)]
    prior_years, *quarters, remainder = stretches(
        [*quarter_starts, datetime(year + 1, 1, 1)]
    )
    ingestions = _get_pending_ingestions(table, data_dir)
    for ingestion in ingestions:
        _append_all(ingestion, [prior_years])
        _append_from_one_reading(ingestion, quarters)

    # Materialise now, because the underlying files are about to be deleted.
    totals_before = materialise(compute_load_totals(warehouse.read(LEDGER)))
    table.compact(file_bytes, "num")
    table.remove_superseded()
    warehouse.report_leftovers(LEDGER)

    for ingestion in ingestions:
        _append_all(ingestion, [quarters[-1], remainder])
    return union_with_label(
        "stage",
        {"before": totals_before, "after": compute_load_totals(warehouse.read(LEDGER))},
    )


def _get_pending_ingestions(table: StoredTable, data_dir: str) -> list[Ingestion]:
    return list(
        iter_pending_ingestions(table, data_dir, "tickets_concierto", "fecha_ticket")
    )


def _append_all(
    intake: Ingestion, loads: list[Stretch], among: DataFrame | None = None
) -> None:
    for date_range in loads:
        append_load(
            intake.table,
            intake.batch(date_range),
            intake.rows(date_range, among).drop("fecha_ticket"),
        )


def _append_from_one_reading(intake: Ingestion, loads: list[Stretch]) -> None:
    """Append consecutive loads from a single scan, avoiding a full ticket scan per load.

    The rows are persisted on executor disks with the extract's partitioning and order, which
    determine the row numbers.
    """
    cached_df = intake.rows(Stretch(loads[0].start, loads[-1].end)).persist(
        StorageLevel.DISK_ONLY
    )
    try:
        _append_all(intake, loads, cached_df)
    finally:
        cached_df.unpersist()
