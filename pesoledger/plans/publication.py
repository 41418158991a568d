"""Jobs that publish tables and then query them by catalog name from a separate session."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from pesoledger.functions.dates import REPORT_DATE, timestamp_ntz_lit
from pesoledger.functions.money import null_to_zero
from pesoledger.plans.bonus_detail import BONUS_TABLE, bonus_load
from pesoledger.plans.overlapping import run_concurrently
from pesoledger.reports.books import publish_stock
from pesoledger.reports.fees import SUMMARY_TABLE, monthly_fee_summary
from pesoledger.reports.fines_view import publish_fines
from pesoledger.reports.library_names import publish_relations
from pesoledger.reports.loans import library_year
from pesoledger.reports.raises import STAFF_TABLE, apply_salary_raise
from pesoledger.sources.catalog import quoted
from pesoledger.sources.extracts import read_extract
from pesoledger.sources.names import create_reader_session
from pesoledger.sources.warehouse import Warehouse

OWNED_LOANS = "loans"


def committed_pay_overview(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_DATE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Commit the salary raise, April fees and bonuses, and join the results per worker.

    The result comes from a separate session that reads the three tables by their catalog names.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    run_concurrently(
        spark,
        lambda job: job(spark, data_dir, as_of=as_of, warehouse=warehouse),
        (apply_salary_raise, monthly_fee_summary, bonus_load),
    )

    reader_session = create_reader_session(spark)
    fees = warehouse.read(SUMMARY_TABLE, reader_session).select(
        col("id_profesional").alias("numrut"), col("total_fee").alias("april_fees")
    )
    bonus_counts = warehouse.read(BONUS_TABLE, reader_session).groupBy("numrut").count()
    return (
        warehouse.read(STAFF_TABLE, reader_session)
        .join(fees, "numrut", "left")
        .join(bonus_counts, "numrut", "left")
        .select(
            "numrut",
            "sueldo_base",
            "april_fees",
            null_to_zero("count").alias("bonus_rows"),
        )
    )


def library_live_publication(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_DATE,
    cutoff: datetime = datetime(2023, 7, 1),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish book stock and fines for loans started before ``cutoff``, then append the rest.

    Nothing is republished. Returns what a new session reads per book through the public names:
    loan counts from the stock table, which is a snapshot, and late loans and net fines from the
    view, which reflects the rows appended to the base table.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    loans = read_extract(spark, data_dir, "prestamo")
    loans_table = warehouse.table(OWNED_LOANS)
    is_before_cutoff = col("fecha_inicio") < timestamp_ntz_lit(cutoff)
    loans_table.replace(loans.filter(is_before_cutoff))
    public_names = publish_relations(
        warehouse, data_dir, loans=warehouse.qualified(OWNED_LOANS)
    )
    stock_table = publish_stock(warehouse, public_names, library_year(as_of))
    fines_view = publish_fines(warehouse, public_names, library_year(as_of))
    loans_table.append(loans.filter(is_before_cutoff.isNull() | ~is_before_cutoff))

    reader_session = create_reader_session(spark)
    fines_per_book = (
        reader_session.table(quoted(fines_view))
        .join(reader_session.table(quoted(public_names["prestamo"])), "prestamoid")
        .groupBy("libroid")
        .agg(count("*").alias("late_loans"), F.sum("net_fine").alias("net_fines"))
    )
    return (
        reader_session.table(quoted(stock_table))
        .select("libroid", col("loans").alias("stock_loans"))
        .join(fines_per_book, "libroid", "left")
        .fillna(0, ["late_loans", "net_fines"])
    )
