"""Incremental updates to consulting fees and premium companies as engagements are booked."""

from functools import partial, reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    flatten,
    lit,
    sort_array,
    try_element_at,
)

from pesoledger.functions.dates import to_epoch_seconds
from pesoledger.functions.money import round_to_long
from pesoledger.operators.rollup import UpsertTable
from pesoledger.plans.fee_history import RUNNING_FEES, running_fees, running_mean_fee
from pesoledger.reports.companies import PREMIUM_THRESHOLD
from pesoledger.sources.extracts import read_extract, stream_extract
from pesoledger.sources.tables import Batch, StoredTable
from pesoledger.sources.warehouse import Warehouse
from pesoledger.streaming.batches import process_available_batches
from pesoledger.streaming.history import HistoryStore

# A company becomes premium on reaching this many engagements, ordered by end time.
MIN_PREMIUM_ENGAGEMENTS = PREMIUM_THRESHOLD + 1

# Span of booking time per history partition. Must not change once the table exists.
SECONDS_PER_BLOCK = 91 * 24 * 3600


def stream_monthly_fees(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Update monthly fees per professional; late bookings count toward the month they ended in."""
    table = (warehouse or Warehouse.scratch(spark)).table("streamed_fees")
    engagements = stream_extract(spark, data_dir, "asesoria", files_per_batch)
    process_available_batches(
        engagements.select("id_profesional", "honorario", "fin_asesoria"),
        table,
        lambda batch_df, batch: RUNNING_FEES.merge(
            table, running_fees(batch_df), batch
        ),
    )
    return table.read().select(
        *RUNNING_FEES.keys,
        "engagements",
        round_to_long("total_fee").alias("total_fee"),
        running_mean_fee().alias("mean_fee"),
        round_to_long("max_fee").alias("max_fee"),
    )


def stream_premium_companies(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Update the premium companies table, including when each company reached the tier.

    Engagements are deduplicated no matter how late a duplicate arrives.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    premium = UpsertTable(warehouse.table("premium_companies"), "cod_empresa")
    base_path = premium.table.folder
    progress = UpsertTable(StoredTable(spark, f"{base_path}/progress"), "cod_empresa")
    seen = HistoryStore(
        StoredTable(spark, f"{base_path}/seen"), "booked_second", SECONDS_PER_BLOCK
    )
    companies = read_extract(spark, data_dir, "empresa")
    engagements = stream_extract(spark, data_dir, "asesoria", files_per_batch)
    process_available_batches(
        engagements,
        premium.table,
        partial(_process_engagement_batch, seen, progress, premium, companies),
    )
    return warehouse.read("premium_companies")


def _process_engagement_batch(
    seen: HistoryStore,
    progress: UpsertTable,
    premium: UpsertTable,
    companies: DataFrame,
    engagements: DataFrame,
    batch: Batch,
) -> None:
    """Deduplicate the batch, update engagement counts and upsert the affected premium companies.

    ``seen`` is committed last, so a replay identifies the same engagements as new.
    """
    if seen.table.has_taken(batch):
        return
    # Use epoch seconds because Spark cannot skip files on a TIMESTAMP_NTZ column.
    keyed_df = engagements.withColumn(seen.key, to_epoch_seconds("fecha_registro"))
    new_df = keyed_df.distinct()
    if seen.table.locations:
        existing_df = seen.related(new_df, on=engagements.columns)
        join_condition = reduce(
            and_,
            (
                new_df[name].eqNullSafe(existing_df[name])
                for name in engagements.columns
            ),
        )
        new_df = new_df.join(existing_df, join_condition, "left_anti")
    staged = seen.draft(new_df)
    valid_df = seen.table.read_draft(staged).filter(col("cod_empresa").isNotNull())
    progress.merge(_summarise_tier_progress(valid_df), _merge_tier_progress, batch)
    premium_updates = (
        progress.lookup(valid_df.select("cod_empresa").distinct())
        .filter(col("engagements") > PREMIUM_THRESHOLD)
        .join(companies, "cod_empresa")
        .withColumn(
            "premium_since", try_element_at("ends", lit(MIN_PREMIUM_ENGAGEMENTS))
        )
        .select("cod_empresa", "nomempresa", "engagements", "premium_since")
    )
    premium.upsert(premium_updates, batch)
    seen.commit(staged, batch)


def _summarise_tier_progress(engagements: DataFrame) -> DataFrame:
    """Return each company's engagement count and the earliest end times relevant to its tier."""
    # Spark also applies this limit before the shuffle, so large companies shuffle few rows per task.
    row_number = F.row_number().over(
        Window.partitionBy("cod_empresa").orderBy("fin_asesoria")
    )
    earliest_ends = (
        engagements.filter(col("fin_asesoria").isNotNull())
        .withColumn("place", row_number)
        .filter(col("place") <= MIN_PREMIUM_ENGAGEMENTS)
        .groupBy("cod_empresa")
        .agg(sort_array(collect_list("fin_asesoria")).alias("ends"))
    )
    counts = engagements.groupBy("cod_empresa").agg(count("*").alias("engagements"))
    return counts.join(earliest_ends, "cod_empresa", "left")


def _merge_tier_progress(summaries: DataFrame) -> DataFrame:
    end_times = sort_array(flatten(collect_list("ends")))
    return summaries.groupBy("cod_empresa").agg(
        F.sum("engagements").alias("engagements"),
        F.slice(end_times, 1, MIN_PREMIUM_ENGAGEMENTS).alias("ends"),
    )
