"""Streaming aggregation of daily billing totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from pesoledger.functions.dates import truncate_to_day
from pesoledger.functions.money import sum_or_zero
from pesoledger.reports.invoices import payment_label
from pesoledger.sources.extracts import stream_extract
from pesoledger.sources.warehouse import Warehouse
from pesoledger.streaming.batches import process_available_batches


def stream_daily_invoices(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Update billing totals by day and payment method; late invoices count on their invoice date.

    There are only four totals per calendar day, so Spark keeps them all in state and each
    micro-batch overwrites the table.
    """
    totals = (
        stream_extract(spark, data_dir, "factura", files_per_batch)
        .filter(col("fecha").isNotNull())
        .groupBy(
            truncate_to_day("fecha").alias("invoice_day"),
            payment_label().alias("payment"),
        )
        .agg(
            count("*").alias("invoices"),
            sum_or_zero("neto").alias("net"),
            sum_or_zero("iva").alias("tax"),
            sum_or_zero("total").alias("billed"),
        )
    )
    table = (warehouse or Warehouse.scratch(spark)).table("daily_invoices")
    # Rewrite replayed batches instead of skipping them: Spark only saves state for computed batches.
    process_available_batches(
        totals,
        table,
        lambda batch_df, _: table.replace(batch_df),
        output_mode="complete",
    )
    return table.read()
