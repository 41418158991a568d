"""Library reports on book utilisation and copy shortages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, greatest, lit, when

from pesoledger.functions.dates import REPORT_DATE, Period, timestamp_ntz_lit
from pesoledger.functions.lists import count_non_null
from pesoledger.functions.money import null_to_zero, rounded_quotient
from pesoledger.operators.overlap import peak_overlap
from pesoledger.reports.library_names import publish_for_period
from pesoledger.reports.loans import library_year
from pesoledger.sources.catalog import quoted
from pesoledger.sources.date_keys import filter_to_period
from pesoledger.sources.extracts import read_extract
from pesoledger.sources.names import read_public, create_reader_session
from pesoledger.sources.warehouse import Warehouse

STOCK_TABLE = "book_utilisation"

# Exclusive lower bounds for high and medium utilisation (loans as a percentage of copies).
HIGH_USE_THRESHOLD = 80
MEDIUM_USE_THRESHOLD = 50
HIGH_USE = "Alto"
MEDIUM_USE = "Medio"
LOW_USE = "Bajo"


def book_utilisation(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_DATE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Rebuild and publish the book utilisation table for loans that started two years ago."""
    warehouse = warehouse or Warehouse.scratch(spark)
    period = library_year(as_of)
    aliases = publish_for_period(warehouse, data_dir, ["libro"], "fecha_inicio", period)
    publish_stock(warehouse, aliases, period)
    return warehouse.read(STOCK_TABLE)


def publish_stock(warehouse: Warehouse, aliases: dict[str, str], period: Period) -> str:
    """Rebuild and publish the stock table from source ``aliases`` and return its public name."""
    books, loans = (
        warehouse.spark.table(quoted(aliases[name])) for name in ("libro", "prestamo")
    )
    warehouse.rebuild(
        STOCK_TABLE,
        compute_utilisation(books, filter_to_period(loans, "fecha_inicio", period)),
    )
    return warehouse.publish(STOCK_TABLE, warehouse.qualified(STOCK_TABLE))


def compute_utilisation(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Compute loans as a percentage of copies for each book with at least one copy.

    All input loans are counted, not just concurrent ones, so utilisation can exceed 100% and
    availability can be negative. Use ``peak_copies_on_loan`` to measure actual shortages.
    """
    loan_counts = loans.groupBy("libroid").agg(count("*").alias("loans"))
    utilisation = col("use_pct")
    return (
        books.select(
            "libroid",
            col("nombre_libro").alias("title"),
            count_non_null("ejemplares").alias("copies"),
        )
        .filter(col("copies") > 0)
        .join(loan_counts, "libroid", "left")
        .orderBy("libroid")
        .withColumn("loans", null_to_zero("loans"))
        .withColumn("available", col("copies") - col("loans"))
        .withColumn("use_pct", rounded_quotient(col("loans") * 100, "copies"))
        .withColumn(
            "use_level",
            when(utilisation > HIGH_USE_THRESHOLD, HIGH_USE)
            .when(utilisation > MEDIUM_USE_THRESHOLD, MEDIUM_USE)
            .otherwise(LOW_USE),
        )
    )


def high_use_books(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_DATE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish the utilisation table and read its high-use books in a separate reader session."""
    warehouse = warehouse or Warehouse.scratch(spark)
    book_utilisation(spark, data_dir, as_of=as_of, warehouse=warehouse)
    stock = read_public(create_reader_session(spark), STOCK_TABLE, warehouse.public)
    return stock.filter(col("use_level") == HIGH_USE).drop("use_level")


def peak_copies_on_loan(
    spark: SparkSession, data_dir: str, *, as_of: datetime = REPORT_DATE
) -> DataFrame:
    """Return each book's peak concurrent loan count, the time of the peak and the copy shortfall."""
    start = col("fecha_inicio")
    end = col("fecha_entrega")
    cutoff = timestamp_ntz_lit(as_of)
    intervals = (
        read_extract(spark, data_dir, "prestamo")
        .filter(col("libroid").isNotNull() & (start < cutoff))
        .filter(end.isNull() | (end > start))
        .select("libroid", "fecha_inicio", when(end < cutoff, end).alias("back"))
    )
    peak = null_to_zero("peak")
    return (
        read_extract(spark, data_dir, "libro")
        .select("libroid", count_non_null("ejemplares").alias("copies"))
        .join(
            peak_overlap(intervals, "libroid", "fecha_inicio", "back"),
            "libroid",
            "left",
        )
        .select(
            "libroid",
            "copies",
            peak.alias("peak_loans"),
            "peak_at",
            greatest(peak - col("copies"), lit(0)).alias("shortfall"),
        )
    )
