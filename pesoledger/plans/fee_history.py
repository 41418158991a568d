"""Monthly fee summary: full rebuilds, single-month backfills and incremental merges."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from pesoledger.functions.dates import Period, truncate_to_month
from pesoledger.functions.money import rounded_int_quotient
from pesoledger.operators.rollup import Rollup, month_partition_name
from pesoledger.reports.fees import (
    read_ended_engagements,
    fee_statistics,
    read_professionals,
)
from pesoledger.sources.extracts import read_extract
from pesoledger.sources.intake import iter_pending_ingestions, stretches
from pesoledger.sources.tables import StoredTable
from pesoledger.sources.warehouse import Warehouse

RUNNING_FEES = Rollup(
    keys=("fee_month", "id_profesional"),
    merges={
        "engagements": F.sum,
        "priced": F.sum,
        "total_fee": F.sum,
        "max_fee": F.max,
    },
    month="fee_month",
)


def running_fees(engagements_df: DataFrame) -> DataFrame:
    """Aggregate a batch of engagements into the schema expected by ``RUNNING_FEES``."""
    return _group_by_month_and_professional(engagements_df).agg(
        count("*").alias("engagements"),
        count("honorario").alias("priced"),
        F.sum("honorario").alias("total_fee"),
        F.max("honorario").alias("max_fee"),
    )


def running_mean_fee() -> Column:
    """Return the rounded mean fee for a row of the running summary."""
    return rounded_int_quotient("total_fee", "priced")


def rebuild_months(
    table: StoredTable, data_dir: str, month: datetime | None = None
) -> None:
    """Recompute staff fee statistics for one month, or all months, in a single commit."""
    if month is None:
        engagements_df = read_extract(table.spark, data_dir, "asesoria")
        target_partitions = None
    else:
        period = Period.month(month.year, month.month)
        engagements_df = read_ended_engagements(table.spark, data_dir, period)
        target_partitions = [period.start.date().isoformat()]
    summary_df = _group_by_month_and_professional(engagements_df).agg(*fee_statistics())
    matched_df = summary_df.join(
        read_professionals(table.spark, data_dir), "id_profesional", "left_semi"
    )
    table.replace_parts(
        matched_df.select(*summary_df.columns),
        month_partition_name("fee_month"),
        target_partitions,
    )


def fee_summary_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    month: datetime = datetime(2024, 4, 1),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build the full fee history if it does not exist, then backfill one month.

    The backfill leaves the files of all other months untouched.
    """
    table = (warehouse or Warehouse.scratch(spark)).table("fee_history")
    if not table.exists:
        rebuild_months(table, data_dir)
    rebuild_months(table, data_dir, month)
    return table.read()


def fee_summary_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    opening: datetime = datetime(2024, 5, 1),
    closing: datetime = datetime(2025, 1, 1),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Merge the engagement files that have arrived since the last run into the fee summary.

    Rows are split into three batches by booking time: before ``opening``, from then to ``closing``,
    and the remainder. The last batch is submitted twice to simulate a scheduler retry after a lost
    acknowledgement. A batch may update any month, however old. An interrupted run must be resumed
    with the same two dates.
    """
    if closing < opening:
        raise ValueError(f"closing {closing} is before opening {opening}")
    table = (warehouse or Warehouse.scratch(spark)).table("running_fees")
    intervals = stretches([opening, closing])
    for ingestion in iter_pending_ingestions(
        table, data_dir, "asesoria", "fecha_registro"
    ):
        for interval in [*intervals, intervals[-1]]:
            RUNNING_FEES.merge(
                table, running_fees(ingestion.rows(interval)), ingestion.batch(interval)
            )
    return table.read().select(
        *RUNNING_FEES.keys,
        "engagements",
        "total_fee",
        running_mean_fee().alias("mean_fee"),
    )


def _group_by_month_and_professional(engagements_df: DataFrame) -> GroupedData:
    has_group_keys = col("fin_asesoria").isNotNull() & col("id_profesional").isNotNull()
    return engagements_df.filter(has_group_keys).groupBy(
        truncate_to_month("fin_asesoria").alias("fee_month"), "id_profesional"
    )
