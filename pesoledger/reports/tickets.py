"""Concert ticket sales and cashier reports.

The data is skewed towards a few sellers, especially the online checkout. Tickets are therefore
aggregated per seller before the staff join, so that no task receives all of a seller's raw rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from pesoledger.functions import ColumnOrName, as_column
from pesoledger.functions.dates import truncate_to_month
from pesoledger.functions.formats import format_currency
from pesoledger.functions.money import (
    TOTAL_TYPE,
    Number,
    exact,
    percent_of,
    round_to_long,
)
from pesoledger.functions.rut import format_padded_rut
from pesoledger.functions.text import capitalised, concat_null_as_empty
from pesoledger.operators.codes import CodeLists
from pesoledger.operators.key_filter import prefilter_parent
from pesoledger.operators.numbering import add_row_numbers_by_group
from pesoledger.operators.sorting import descending
from pesoledger.sources.extracts import extract_digest, read_extract
from pesoledger.sources.warehouse import Warehouse

CASHIER = "CAJERO"

# Maps each extract to its warehouse copy. Both copies are bucketed identically by ticket number.
BUCKETED_COPIES = {
    "tickets_concierto": "tickets_by_number",
    "comisiones_ticket": "commissions_by_number",
}


def read_tickets_and_commissions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> tuple[DataFrame, DataFrame]:
    """Read both extracts, using each one's bucketed copy if its source digest still matches."""

    def read_source(extract: str) -> DataFrame:
        source_digest = (
            warehouse and warehouse.table(BUCKETED_COPIES[extract]).version.origin
        )
        if source_digest and source_digest == extract_digest(spark, data_dir, extract):
            return warehouse.read(BUCKETED_COPIES[extract])
        return read_extract(spark, data_dir, extract)

    return read_source("tickets_concierto"), read_source("comisiones_ticket")


def filter_cashiers(workers: DataFrame, codes: CodeLists) -> DataFrame:
    """Return workers whose ``category`` label exactly matches ``CASHIER``."""
    labelled = codes.attach(
        workers, "tipo_trabajador", "id_categoria_t", label="category"
    )
    return labelled.filter(col("category") == CASHIER)


def top_ticket() -> Column:
    """Return an aggregate that selects the ticket with the largest amount, as a struct.

    Null amounts rank highest, and ties go to the higher ticket number. Using ``max`` allows
    partial aggregation before the shuffle and merging with earlier results.
    """
    is_null_amount = col("monto_ticket").isNull().alias("unknown_amount")
    return F.max(struct(is_null_amount, "monto_ticket", "nro_ticket"))


def ticket_bonus(amount: ColumnOrName) -> Column:
    """Compute a seller's unrounded top-ticket bonus, applying the tier rate to the full amount."""
    amount = as_column(amount)
    return (
        when(amount > 100_000, percent_of(amount, 7))
        .when(amount > 50_000, percent_of(amount, 5))
        .otherwise(0)
    )


def aggregate_commissions_by_ticket(commissions: DataFrame) -> DataFrame:
    """Return the commission record count (``bookings``) and total ``commission`` per ticket."""
    return commissions.groupBy("nro_ticket").agg(
        count("*").alias("bookings"), F.sum("valor_comision").alias("commission")
    )


def commission_totals() -> list[Column]:
    """Return aggregates for tickets joined to ``aggregate_commissions_by_ticket``.

    Each ticket is counted once per commission record.
    """
    return [
        F.sum("bookings").alias("pairs"),
        F.sum(col("monto_ticket") * col("bookings")).cast(TOTAL_TYPE).alias("sold"),
        F.sum("commission").cast(TOTAL_TYPE).alias("commission"),
    ]


def cashier_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    floor: Number = 50_000,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return commissioned sales and commission for each cashier whose sales exceed ``floor``.

    A ticket is counted once per commission record and excluded if it has none; the commission
    reconciliation lists those cases. Rows are sorted lexicographically by formatted sales amount.
    Other sellers' tickets are filtered out during the scan. If the warehouse has up-to-date
    bucketed copies, neither large table is shuffled.
    """
    codes = CodeLists.read(spark, data_dir)
    tickets, commissions = read_tickets_and_commissions(spark, data_dir, warehouse)
    cashiers = filter_cashiers(read_extract(spark, data_dir, "trabajador"), codes)
    cashiers = codes.attach(
        cashiers, "comuna_ciudad", "id_ciudad", label="city", shown=capitalised
    )
    # The staff table can grow too large to broadcast, so prefilter with a Bloom filter of its keys.
    sales = (
        prefilter_parent(
            tickets.withColumnRenamed("numrut_t", "numrut"), cashiers, "numrut"
        )
        .join(aggregate_commissions_by_ticket(commissions), "nro_ticket")
        .groupBy("numrut")
        .agg(*commission_totals())
        .filter(col("sold") > exact(floor, "floor"))
    )
    return (
        cashiers.join(sales, "numrut")
        .withColumn("sold_text", format_currency("sold", digits=7))
        .orderBy(descending("sold_text"), "numrut")
        .select(
            "numrut",
            format_padded_rut("numrut", "dvrut").alias("rut"),
            capitalised(concat_null_as_empty(" ", "nombre", "appaterno")).alias("name"),
            col("pairs").alias("tickets"),
            round_to_long("sold").alias("sold"),
            round_to_long("commission").alias("commission"),
            "sold_text",
            format_currency("commission", digits=7).alias("commission_text"),
            "category",
            "city",
        )
    )


def cashier_monthly_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-selling cashier per branch and month, along with the branch total.

    Ties go to the higher ``numrut``.
    """
    cashiers = filter_cashiers(
        read_extract(spark, data_dir, "trabajador"), CodeLists.read(spark, data_dir)
    )
    return (
        read_extract(spark, data_dir, "tickets_concierto")
        .filter(col("fecha_ticket").isNotNull() & col("monto_ticket").isNotNull())
        .groupBy(
            col("numrut_t").alias("numrut"),
            truncate_to_month("fecha_ticket").alias("sale_month"),
        )
        .agg(count("*").alias("tickets"), F.sum("monto_ticket").alias("sold"))
        .join(cashiers, "numrut")
        .groupBy("sale_month", "id_sucursal")
        .agg(
            F.max(struct("sold", "numrut", "tickets")).alias("best"),
            F.sum("sold").cast(TOTAL_TYPE).alias("branch_sold"),
        )
        .select(
            "sale_month",
            "id_sucursal",
            "best.numrut",
            "best.tickets",
            "best.sold",
            "branch_sold",
        )
    )


def ticket_rank_per_worker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each seller's tickets by amount descending; null sellers form a single group."""
    tickets = read_extract(spark, data_dir, "tickets_concierto").drop("fecha_ticket")
    sort_keys = [descending("monto_ticket"), descending("nro_ticket")]
    return add_row_numbers_by_group(tickets, "numrut_t", sort_keys, "place")
