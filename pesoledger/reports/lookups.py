"""Partitioned or bucketed copies of large tables, and the frequent lookups they optimise."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from pesoledger.functions.dates import Period, truncate_to_month
from pesoledger.functions.money import TOTAL_TYPE, sum_or_zero
from pesoledger.operators.layout import CaseInsensitiveLayout, DateLayout
from pesoledger.operators.skew import shuffle_partitions
from pesoledger.reports.loans import is_returned_late
from pesoledger.reports.tickets import BUCKETED_COPIES, aggregate_commissions_by_ticket
from pesoledger.sources.extracts import extract_digest, read_extract
from pesoledger.sources.warehouse import Warehouse

LOANS_TABLE = "loans_by_due_date"

BY_DUE_DATE = DateLayout(
    "fecha_termino", grain="year", then_by=("fecha_entrega", "prestamoid")
)
BY_END_DATE = DateLayout(
    "fin_asesoria", grain="month", then_by=("id_profesional", "honorario")
)
BY_SURNAME = CaseInsensitiveLayout("apmaterno", key="surname_key", then_by=("numrut",))


def store_loans_by_due_date(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Rebuild the loans table, partitioned by due year and sorted by due and return date."""
    loans = BY_DUE_DATE.arrange(read_extract(warehouse.spark, data_dir, "prestamo"))
    return warehouse.rebuild(LOANS_TABLE, loans, partition_by=BY_DUE_DATE.folder_column)


def loans_by_due_date_layout(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = datetime(2023, 1, 1),
    end: datetime = datetime(2024, 1, 1),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write loans partitioned by due year and look up late returns due in the given period."""
    stored_loans = store_loans_by_due_date(
        warehouse or Warehouse.scratch(spark), data_dir
    )
    return BY_DUE_DATE.lookup(stored_loans, Period(start, end)).filter(
        is_returned_late()
    )


def engagements_by_end_layout(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = datetime(2024, 3, 1),
    end: datetime = datetime(2024, 5, 1),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write engagements partitioned by end month and look up those ending in the given period."""
    warehouse = warehouse or Warehouse.scratch(spark)
    engagements = BY_END_DATE.arrange(read_extract(spark, data_dir, "asesoria"))
    stored_engagements = warehouse.rebuild(
        "engagements_by_end_date", engagements, partition_by=BY_END_DATE.folder_column
    )
    return BY_END_DATE.lookup(stored_engagements, Period(start, end))


def surname_lookup_layout(
    spark: SparkSession,
    data_dir: str,
    *,
    surname: str = "ñandeluz",
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write staff partitioned for lookups by second surname and return matches for ``surname``.

    Matching is case-insensitive, but accents and whitespace are significant.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    staff = BY_SURNAME.arrange(read_extract(spark, data_dir, "trabajador"))
    stored_staff = warehouse.rebuild(
        "staff_by_surname", staff, partition_by=BY_SURNAME.folder_column
    )
    return BY_SURNAME.lookup(stored_staff, surname).select(
        "numrut", "nombre", "appaterno", "apmaterno", BY_SURNAME.key
    )


def tickets_by_number_layout(
    spark: SparkSession,
    data_dir: str,
    *,
    buckets: int | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Bucket tickets and commissions by ticket number and report monthly commission coverage.

    Joining these tables is the largest shuffle of any job. Writing them bucketed incurs it once:
    the cashier sales and commission reconciliation reports can then use a bucketed join until the
    extracts change. ``buckets`` defaults to the number of shuffle partitions.
    """
    warehouse = warehouse or Warehouse.scratch(spark)

    def write_bucketed_copy(extract: str) -> DataFrame:
        source_digest = extract_digest(spark, data_dir, extract)
        df = read_extract(spark, data_dir, extract)
        num_buckets = buckets or shuffle_partitions(df)
        return warehouse.rebuild_bucketed(
            BUCKETED_COPIES[extract], df, "nro_ticket", num_buckets, source_digest
        )

    tickets = write_bucketed_copy("tickets_concierto")
    commissions = write_bucketed_copy("comisiones_ticket")
    return (
        tickets.join(aggregate_commissions_by_ticket(commissions), "nro_ticket", "left")
        .groupBy(truncate_to_month("fecha_ticket").alias("sale_month"))
        .agg(
            count("*").alias("tickets"),
            count("bookings").alias("commissioned"),
            sum_or_zero("monto_ticket").alias("sold"),
            sum_or_zero("commission").cast(TOTAL_TYPE).alias("commission"),
        )
    )
