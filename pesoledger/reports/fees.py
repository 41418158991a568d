"""Consulting fee reports by professional and by business sector.

Engagements have no primary key, so duplicate rows count as separate engagements.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    try_divide,
    when,
    year,
)

from pesoledger.functions.dates import REPORT_DATE, Period, timestamp_ntz_lit
from pesoledger.functions.formats import format_thousands
from pesoledger.functions.money import (
    TOTAL_TYPE,
    rounded_mean,
    sum_or_zero,
    round_to_long,
)
from pesoledger.functions.text import capitalised, concat_null_as_empty
from pesoledger.operators.codes import CodeLists
from pesoledger.operators.skew import join_parent
from pesoledger.sources.extracts import read_extract, read_period
from pesoledger.sources.warehouse import Warehouse

# Business sector codes.
BANKING = 3
RETAIL = 4

# By default, the fee summary covers April of the previous year.
SUMMARY_MONTH = 4
SUMMARY_TABLE = "monthly_fee_summary"


def fee_statistics() -> list[Column]:
    """Return aggregates for engagement count and total, mean, min and max fee in whole pesos."""
    return [
        count("*").alias("engagements"),
        round_to_long(F.sum("honorario")).alias("total_fee"),
        rounded_mean("honorario").alias("mean_fee"),
        round_to_long(F.min("honorario")).alias("min_fee"),
        round_to_long(F.max("honorario")).alias("max_fee"),
    ]


def is_booked_before(cutoff: datetime | None) -> Column:
    """Check for a non-null booking time before ``cutoff``. Always true if ``cutoff`` is None."""
    booked_at = col("fecha_registro")
    return (
        booked_at.isNotNull() & (booked_at < timestamp_ntz_lit(cutoff))
        if cutoff
        else lit(True)
    )


def read_ended_engagements(
    spark: SparkSession,
    data_dir: str,
    period: Period,
    booked_before: datetime | None = None,
) -> DataFrame:
    """Read the engagements that ended in the given period."""
    engagements = read_period(spark, data_dir, "asesoria", "fin_asesoria", period)
    return engagements.filter(is_booked_before(booked_before))


def read_professionals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read workers, renaming their ID column to match the engagement join key."""
    workers = read_extract(spark, data_dir, "trabajador")
    return workers.withColumnRenamed("numrut", "id_profesional")


def cross_sector_fees(
    spark: SparkSession, data_dir: str, *, booked_before: datetime | None = None
) -> DataFrame:
    """Return banking and retail engagement counts and fees for professionals who worked in both."""
    sector = col("cod_sector")
    sector_filters = {
        "bank": sector == BANKING,
        "retail": sector == RETAIL,
        "total": sector.isin(BANKING, RETAIL),
    }
    metrics = {}
    for name, condition in sector_filters.items():
        fees = F.sum(when(condition, col("honorario")).otherwise(0))
        metrics[f"{name}_count"] = count_if(condition)
        metrics[f"{name}_fees"] = format_thousands(fees, digits=9)

    # Requiring both counts to be positive intersects the two sectors' professionals.
    return (
        _read_engagements_with_sector(spark, data_dir, booked_before)
        .groupBy("id_profesional")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .filter((col("bank_count") > 0) & (col("retail_count") > 0))
        .join(read_professionals(spark, data_dir), "id_profesional")
        .orderBy("id_profesional")
        .select("id_profesional", _format_name_surnames_first().alias("name"), *metrics)
    )


def monthly_fee_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_DATE,
    month: int = SUMMARY_MONTH,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Rebuild the per-professional fee table for engagements ending in ``month`` of last year."""
    warehouse = warehouse or Warehouse.scratch(spark)
    period = Period.month(as_of.year - 1, month)
    return warehouse.rebuild(SUMMARY_TABLE, fee_summary(spark, data_dir, period))


def fee_summary(
    spark: SparkSession,
    data_dir: str,
    period: Period,
    booked_before: datetime | None = None,
) -> DataFrame:
    """Compute a period's fee statistics per professional with a known profession and district."""
    codes = CodeLists.read(spark, data_dir)
    engagements = read_ended_engagements(spark, data_dir, period, booked_before)
    fees = engagements.groupBy("id_profesional").agg(*fee_statistics())
    summary = fees.join(read_professionals(spark, data_dir), "id_profesional")
    summary = codes.attach(summary, "profesion", "cod_profesion", label="profession")
    summary = codes.attach(summary, "comuna_ciudad", "id_ciudad", label="district")
    return summary.orderBy("id_profesional").select(
        "id_profesional",
        _format_name_surnames_first().alias("name"),
        "profession",
        "district",
        *fees.drop("id_profesional").columns,
    )


def sector_fee_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate engagements by year and sector, including each sector's share of annual fees."""
    year_total = F.sum("fees").over(Window.partitionBy("end_year"))
    return (
        _read_engagements_with_sector(spark, data_dir)
        .filter(col("fin_asesoria").isNotNull())
        .groupBy(year("fin_asesoria").alias("end_year"), "cod_sector")
        .agg(
            count("*").alias("engagements"),
            count_distinct("id_profesional").alias("professionals"),
            count_distinct("cod_empresa").alias("companies"),
            sum_or_zero("honorario").alias("fees"),
        )
        .withColumn(
            "fee_share",
            try_divide(col("fees").cast("double"), year_total.cast("double")),
        )
    )


def repeat_business(
    spark: SparkSession, data_dir: str, *, as_of: datetime = REPORT_DATE
) -> DataFrame:
    """Compute client retention and retained fees per professional over the last two full years."""
    is_last_year = Period.year(as_of.year - 1).holds("fin_asesoria")
    return (
        read_ended_engagements(
            spark, data_dir, Period.years(as_of.year - 2, as_of.year - 1)
        )
        .filter(col("id_profesional").isNotNull() & col("cod_empresa").isNotNull())
        .groupBy("id_profesional", "cod_empresa")
        .agg(
            bool_or(~is_last_year).alias("served_earlier"),
            bool_or(is_last_year).alias("came_back"),
            F.sum(when(is_last_year, col("honorario"))).alias("fees"),
        )
        .filter("served_earlier")
        .groupBy("id_profesional")
        .agg(
            count("*").alias("earlier_companies"),
            count_if("came_back").alias("retained_companies"),
            sum_or_zero("fees").cast(TOTAL_TYPE).alias("retained_fees"),
        )
    )


def _read_engagements_with_sector(
    spark: SparkSession, data_dir: str, booked_before: datetime | None = None
) -> DataFrame:
    """Read engagements with their company's sector, dropping those with no matching company."""
    sectors = read_extract(spark, data_dir, "empresa").select(
        "cod_empresa", "cod_sector"
    )
    engagements = read_extract(spark, data_dir, "asesoria").filter(
        is_booked_before(booked_before)
    )
    salt_cols = ["id_profesional", "honorario"]
    return join_parent(engagements, sectors, "cod_empresa", spread_by=salt_cols)


def _format_name_surnames_first() -> Column:
    return capitalised(concat_null_as_empty(" ", "appaterno", "apmaterno", "nombre"))
