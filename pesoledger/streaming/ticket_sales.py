"""Streaming aggregation of ticket sales and commissions per seller."""

from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pesoledger.functions.dates import truncate_to_month
from pesoledger.functions.money import round_to_long
from pesoledger.operators.rollup import UpsertTable, Rollup
from pesoledger.reports.tickets import (
    aggregate_commissions_by_ticket,
    commission_totals,
    ticket_bonus,
    top_ticket,
)
from pesoledger.sources.extracts import stream_extract
from pesoledger.sources.tables import Batch, StoredTable
from pesoledger.sources.warehouse import Warehouse
from pesoledger.streaming.batches import process_available_batches
from pesoledger.streaming.history import HistoryStore

# Consecutive ticket numbers per history partition. Must not change once the table exists.
TICKETS_PER_BLOCK = 2**24

COMMISSION_TOTALS = Rollup(
    keys=("numrut_t", "sale_month"),
    merges={"pairs": F.sum, "sold": F.sum, "commission": F.sum},
    month="sale_month",
)


def stream_largest_ticket(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Update each seller's ticket count, largest ticket and the bonus for that ticket."""
    warehouse = warehouse or Warehouse.scratch(spark)
    sellers = UpsertTable(warehouse.table("top_tickets"), "numrut_t")

    def merge_batch(tickets: DataFrame, batch: Batch) -> None:
        sellers.merge(
            _aggregate_by_seller(tickets.withColumn("tickets", lit(1))),
            _aggregate_by_seller,
            batch,
        )

    sales = stream_extract(spark, data_dir, "tickets_concierto", files_per_batch)
    process_available_batches(
        sales.filter(col("numrut_t").isNotNull()).drop("fecha_ticket"),
        sellers.table,
        merge_batch,
    )
    return warehouse.read("top_tickets")


def stream_ticket_commissions(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Join sales to commissions regardless of arrival order, and update monthly seller totals."""
    warehouse = warehouse or Warehouse.scratch(spark)
    sales = stream_extract(spark, data_dir, "tickets_concierto", files_per_batch)
    commissions = stream_extract(spark, data_dir, "comisiones_ticket", files_per_batch)
    sales = sales.withColumn("sale_month", truncate_to_month("fecha_ticket")).drop(
        "fecha_ticket"
    )
    events = sales.withColumn("is_sale", lit(True)).unionByName(
        commissions.withColumn("is_sale", lit(False)), allowMissingColumns=True
    )
    totals = warehouse.table("commission_totals")
    history_table = StoredTable(spark, f"{totals.folder}/arrivals")
    process_batch = partial(
        _process_commission_batch,
        HistoryStore(history_table, "nro_ticket", TICKETS_PER_BLOCK),
        totals,
    )
    process_available_batches(
        events.filter(col("nro_ticket").isNotNull()), totals, process_batch
    )
    return totals.read()


def _aggregate_by_seller(counted: DataFrame) -> DataFrame:
    """Merge partial aggregates (``tickets`` count and largest ticket) into one row per seller."""
    return (
        counted.groupBy("numrut_t")
        .agg(F.sum("tickets").alias("tickets"), top_ticket().alias("top"))
        .select("numrut_t", "tickets", "top.nro_ticket", "top.monto_ticket")
        .withColumn("bonus", round_to_long(ticket_bonus("monto_ticket")))
    )


def _process_commission_batch(
    history: HistoryStore, totals: StoredTable, events: DataFrame, batch: Batch
) -> None:
    """Merge new sale-commission matches into the totals, then append the batch to the history.

    Commissions are stored as a count and sum per ticket. The history is committed last, so a
    replay joins the batch to the same earlier rows.
    """
    if history.table.has_taken(batch):
        return
    is_sale = col("is_sale")
    commissions_by_ticket = aggregate_commissions_by_ticket(
        events.filter(~is_sale)
    ).withColumn("is_sale", lit(False))
    sale_events = events.filter(is_sale).drop("valor_comision")
    staged = history.draft(
        sale_events.unionByName(commissions_by_ticket, allowMissingColumns=True)
    )
    staged_df = history.table.read_draft(staged)
    new_sales, new_commissions = _split_sales_and_commissions(staged_df)
    matched_df = new_sales.join(new_commissions, "nro_ticket")
    with ExitStack() as stack:
        if history.table.locations:
            history_df = history.related(staged_df).persist()
            stack.callback(history_df.unpersist)
            old_sales, old_commissions = _split_sales_and_commissions(history_df)
            matched_df = matched_df.union(new_sales.join(old_commissions, "nro_ticket"))
            matched_df = matched_df.union(old_sales.join(new_commissions, "nro_ticket"))
        summary = matched_df.groupBy(*COMMISSION_TOTALS.keys).agg(*commission_totals())
        COMMISSION_TOTALS.merge(totals, summary, batch)
    history.commit(staged, batch)


def _split_sales_and_commissions(history_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split history rows into sales and per-ticket commissions."""
    commissions = history_df.filter(~col("is_sale")).select(
        "nro_ticket", "bookings", "commission"
    )
    return history_df.filter("is_sale").drop("bookings", "commission"), commissions
