"""Library loan reports: late-return rules and per-student borrowing history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from pesoledger.functions.dates import REPORT_DATE, Period, elapsed_days
from pesoledger.sources.extracts import read_extract, read_period

RETURNED_LATE = "fecha_entrega > fecha_termino"


def library_year(as_of: datetime) -> Period:
    """Return the library's annual reporting period: the calendar year two years before ``as_of``."""
    return Period.year(as_of.year - 2)


def is_returned_late() -> Column:
    """Check whether a loan was returned after its due time; null if either timestamp is null."""
    return expr(RETURNED_LATE)


def days_late() -> Column:
    """Compute whole days from due time to return; less than a day late counts as 0."""
    return elapsed_days("fecha_termino", "fecha_entrega")


def borrower_loan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans, late returns and open loans per student, including students with no loans."""
    loan_stats = (
        read_extract(spark, data_dir, "prestamo")
        .groupBy(col("alumnoid").alias("numrun"))
        .agg(
            count("*").alias("loans"),
            count_if(is_returned_late()).alias("late_returns"),
            count_if(col("fecha_entrega").isNull()).alias("unreturned"),
            F.max("fecha_inicio").alias("last_loan"),
        )
    )
    return (
        read_extract(spark, data_dir, "cliente")
        .filter(col("carreraid").isNotNull())
        .select("numrun", "carreraid")
        .join(loan_stats, "numrun", "left")
        .fillna(0, ["loans", "late_returns", "unreturned"])
    )


def returning_borrowers(
    spark: SparkSession, data_dir: str, *, as_of: datetime = REPORT_DATE
) -> DataFrame:
    """Count students per programme who started a loan in each of the last two full years."""
    earlier_borrowers, later_borrowers = (
        read_period(spark, data_dir, "prestamo", "fecha_inicio", Period.year(year))
        .select(col("alumnoid").alias("numrun"))
        .distinct()
        for year in (as_of.year - 2, as_of.year - 1)
    )
    return (
        read_extract(spark, data_dir, "cliente")
        .filter(col("carreraid").isNotNull())
        .join(earlier_borrowers.intersect(later_borrowers), "numrun", "left_semi")
        .groupBy("carreraid")
        .agg(count("*").alias("students"))
    )
