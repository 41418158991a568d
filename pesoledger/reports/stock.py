"""Product reports: stock alerts, stock valuation and description searches."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    upper,
    when,
)

from pesoledger.functions.formats import format_currency, format_two_decimals
from pesoledger.functions.money import Number, exact, percent_of, sum_or_zero
from pesoledger.functions.patterns import LikePattern
from pesoledger.operators.sorting import descending
from pesoledger.sources.extracts import read_extract

PESOS_PER_DOLLAR = 950
LOW_STOCK = 40
HIGH_STOCK = 60

IMPORTED = "i"
SHOES_PATTERN = "%zapato%"

# The buyers' saved LIKE patterns, with "!" as the escape character.
SAVED_SEARCH_PATTERNS = (
    SHOES_PATTERN,
    "zapat_ %",
    "%0!% algod_n%",
    "%charol_segunda%",
    "%negro\\gris%",
    "%niño n° 2_",
    "%!_%",
)

# Products with stock above the threshold are offered at this percentage discount.
OFFER_STOCK_THRESHOLD = 80
OFFER_DISCOUNT = 10


@dataclass(frozen=True)
class StockParameters:
    """Exchange rate and low/high stock thresholds for a run."""

    rate: Decimal
    low: Decimal
    high: Decimal

    @classmethod
    def checked(cls, rate: Number, low: Number, high: Number) -> Self:
        """Create a validated instance.

        Raises ``ValueError`` with the parameter name if a value is missing or not a number.
        """
        return cls(exact(rate, "rate"), exact(low, "low"), exact(high, "high"))

    def alert(self) -> Column:
        stock = col("totalstock")
        return (
            when(stock.isNull(), "Sin datos")
            .when(stock < self.low, "¡ ALERTA stock muy bajo!")
            .when(stock <= self.high, "¡Reabastecer pronto!")
            .otherwise("OK")
        )

    def unit_cost(self) -> Column:
        """Convert a product's unit cost from US dollars to whole pesos."""
        return F.round(col("valorcompradolar") * self.rate)


def stock_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    rate: Number = PESOS_PER_DOLLAR,
    low: Number = LOW_STOCK,
    high: Number = HIGH_STOCK,
    pattern: str = SHOES_PATTERN,
    escape: str | None = None,
) -> DataFrame:
    """List imported shoes with their cost in dollars and pesos, stock alert and offer price.

    Shoes are identified by a case-insensitive LIKE match of ``pattern`` on the full description.
    ``%`` matches any sequence of characters and ``_`` exactly one, unless preceded by ``escape``.
    """
    params = StockParameters.checked(rate, low, high)
    is_shoe = LikePattern.parse(pattern, escape).matches("descripcion")
    offer = format_currency(percent_of("vunitario", 100 - OFFER_DISCOUNT), digits=8)
    return (
        read_extract(spark, data_dir, "producto")
        .filter((col("procedencia") == IMPORTED) & is_shoe)
        .orderBy(descending("codproducto"))
        .select(
            "codproducto",
            "descripcion",
            _format_cost(
                format_two_decimals("valorcompradolar", digits=2), "USD"
            ).alias("cost_usd"),
            _format_cost(format_currency(params.unit_cost(), digits=8), "PESOS").alias(
                "cost_pesos"
            ),
            "totalstock",
            params.alert().alias("alert"),
            when(col("totalstock") > OFFER_STOCK_THRESHOLD, offer)
            .otherwise("N/A")
            .alias("offer"),
        )
    )


def stock_valuation(
    spark: SparkSession,
    data_dir: str,
    *,
    rate: Number = PESOS_PER_DOLLAR,
    low: Number = LOW_STOCK,
    high: Number = HIGH_STOCK,
) -> DataFrame:
    """Aggregate stock value in pesos and unit shortfall against ``high``, by origin and alert."""
    params = StockParameters.checked(rate, low, high)
    stock = col("totalstock")
    shortfall = when(stock < params.high, ceil(params.high - stock))
    return (
        read_extract(spark, data_dir, "producto")
        .groupBy("procedencia", params.alert().alias("alert"))
        .agg(
            count("*").alias("products"),
            count_if(col("valorcompradolar").isNull()).alias("uncosted"),
            sum_or_zero(stock * params.unit_cost())
            .cast("decimal(38,0)")
            .alias("stock_value"),
            sum_or_zero(shortfall.cast("long")).alias("units_short"),
        )
    )


def product_pattern_search(
    spark: SparkSession,
    data_dir: str,
    *,
    patterns: Sequence[str] = SAVED_SEARCH_PATTERNS,
    escape: str | None = "!",
) -> DataFrame:
    """Return one row per product and LIKE pattern matching its full description, ignoring case.

    Patterns are numbered from 1. ``%`` matches any sequence of characters and ``_`` exactly one,
    unless preceded by ``escape``. Null or empty descriptions never match. All patterns are
    evaluated in a single pass, without a shuffle.
    """
    if isinstance(patterns, str) or not patterns:
        raise ValueError(f"patterns must be a list of at least one, got {patterns!r}")
    match_exprs = (
        when(LikePattern.parse(pattern, escape).matches_upper(col("upper")), pattern_no)
        for pattern_no, pattern in enumerate(patterns, 1)
    )
    return (
        read_extract(spark, data_dir, "producto")
        .withColumn("upper", upper("descripcion"))
        .withColumn("pattern_no", explode(array(*match_exprs)))
        .filter(col("pattern_no").isNotNull())
        .select("pattern_no", "codproducto", "descripcion", "totalstock")
    )


def _format_cost(amount: Column, currency: str) -> Column:
    return coalesce(concat(amount, lit(f" {currency}")), lit("Sin registro"))
