"""Credit card reports. The extract stores cards as an array column on each customer."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    concat,
    count,
    count_if,
    floor,
    inline,
    lit,
    posexplode_outer,
)

from pesoledger.functions.dates import REPORT_DATE, Period, elapsed_years
from pesoledger.functions.formats import format_thousands
from pesoledger.functions.money import rounded_mean, sum_or_zero
from pesoledger.functions.rut import format_padded_rut
from pesoledger.operators.sorting import ascending
from pesoledger.sources.extracts import read_extract
from pesoledger.sources.warehouse import Warehouse


def age_order() -> list[Column]:
    """Return the sort keys for the high-credit card report, youngest cardholder first."""
    return [ascending("age"), ascending("numrun")]


def high_credit_cards(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_DATE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Rebuild the table of cards whose available credit is at or above last year's maximum.

    The threshold comes from cards requested last year, but cards from any date can qualify.
    If none were requested last year, the threshold is null and the result is empty.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    report = high_credit_rows(read_extract(spark, data_dir, "cliente"), as_of)
    return warehouse.rebuild("high_credit_cards", report)


def high_credit_rows(customers: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the rows of ``high_credit_cards`` without writing the table."""
    last_year = as_of.year - 1
    cards = customers.select("numrun", "dvrun", "fecha_nacimiento", inline("tarjetas"))
    credit = col("cupo_disp_compra")
    last_year_cards = cards.filter(Period.year(last_year).holds("fecha_solic_tarjeta"))
    threshold = last_year_cards.agg(F.max(credit)).scalar()

    return (
        cards.filter(credit >= threshold)
        .withColumn("age", elapsed_years("fecha_nacimiento", as_of))
        .orderBy(*age_order())
        .select(
            "numrun",
            _add_prefix("RUT:", format_padded_rut("numrun", "dvrun")).alias("rut"),
            "age",
            _add_prefix("$", format_thousands(credit, digits=9)).alias("credit_text"),
            _add_prefix("$", format_thousands(threshold, digits=6)).alias("bar_text"),
            lit(last_year).alias("compared_year"),
        )
    )


def card_credit_by_age(
    spark: SparkSession, data_dir: str, *, as_of: datetime = REPORT_DATE
) -> DataFrame:
    """Aggregate customers, cardholders and available credit by customer type and age decade."""
    decade = (floor(elapsed_years("fecha_nacimiento", as_of) / 10) * 10).cast("int")
    # A customer's first card has position 0; customers with no cards get one null-position row.
    cards = posexplode_outer(array_compact("tarjetas.cupo_disp_compra"))
    position = col("position")
    return (
        read_extract(spark, data_dir, "cliente")
        .withColumn("age_decade", decade)
        .select("cod_tipo_cliente", "age_decade", cards.alias("position", "credit"))
        .groupBy("cod_tipo_cliente", "age_decade")
        .agg(
            count_if(position.isNull() | (position == 0)).alias("customers"),
            count_if(position == 0).alias("holders"),
            count("credit").alias("cards"),
            sum_or_zero("credit").alias("total_credit"),
            rounded_mean("credit").alias("mean_credit"),
        )
    )


def _add_prefix(prefix: str, text: Column) -> Column:
    return concat(lit(prefix), text)
