"""Rental reports: rent per square metre by property type, and high-rent outliers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, raise_error, when

from pesoledger.functions.money import (
    Number,
    exact,
    fraction_exceeds,
    rounded_mean,
    rounded_quotient,
)
from pesoledger.operators.codes import CodeLists
from pesoledger.operators.skew import join_parent
from pesoledger.operators.sorting import ascending, descending
from pesoledger.sources.extracts import read_extract
from pesoledger.sources.scratch import materialise

# In pesos per square metre. Only types above the threshold are listed; the limits set their class.
LISTING_THRESHOLD = 1_000
ECONOMY_UPPER_LIMIT = 1_500
MEDIUM_UPPER_LIMIT = 2_500


def rent_per_area_aggregates() -> list[Column]:
    """Return aggregates whose ratio ``level_rent / level_area`` equals mean rent over mean area.

    Each mean ignores nulls independently. Keeping the ratio as a fraction avoids rounding either.
    """
    return [
        (F.sum("valor_arriendo") * count("superficie")).alias("level_rent"),
        (F.sum("superficie") * count("valor_arriendo")).alias("level_area"),
    ]


def rent_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rent per square metre and price class by property type, most expensive first.

    Types are grouped by label. The job fails if a type has rent values but a mean area of zero.
    """
    properties = CodeLists.read(spark, data_dir).attach(
        read_extract(spark, data_dir, "propiedad"),
        "tipo_propiedad",
        "id_tipo_propiedad",
        label="property_type",
    )
    has_zero_area = col("level_rent").isNotNull() & (col("level_area") == 0)
    error_msg = format_string(
        "the mean area of property type %s is zero", "property_type"
    )
    rent_per_m2 = rounded_quotient("level_rent", "level_area")
    ratio = col("ratio")
    return (
        properties.groupBy("property_type")
        .agg(
            count("*").alias("property_count"),
            rounded_mean("valor_arriendo").alias("mean_rent"),
            rounded_mean("superficie").alias("mean_area"),
            *rent_per_area_aggregates(),
        )
        .withColumn(
            "ratio", when(has_zero_area, raise_error(error_msg)).otherwise(rent_per_m2)
        )
        .drop("level_rent", "level_area")
        .filter(ratio > LISTING_THRESHOLD)
        .withColumn(
            "price_class",
            when(ratio <= ECONOMY_UPPER_LIMIT, "Económico")
            .when(ratio <= MEDIUM_UPPER_LIMIT, "Medio")
            .otherwise("Alto"),
        )
        .orderBy(descending(ratio), ascending("property_type"))
    )


def rents_above_type_level(
    spark: SparkSession, data_dir: str, *, factor: Number = 1.5
) -> DataFrame:
    """Return properties whose rent per square metre exceeds ``factor`` times that of their type."""
    multiplier = exact(factor, "factor")
    properties = read_extract(spark, data_dir, "propiedad")
    rent = col("valor_arriendo")
    area = col("superficie")
    type_rent = col("level_rent")
    type_area = col("level_area")
    # Materialise the aggregate so the join sees its small size and avoids shuffling properties.
    type_stats = materialise(
        properties.groupBy("id_tipo_propiedad")
        .agg(*rent_per_area_aggregates())
        .filter(type_area > 0)
    )
    return (
        join_parent(
            properties, type_stats, "id_tipo_propiedad", spread_by=["nro_propiedad"]
        )
        .filter(
            (area > 0) & fraction_exceeds(rent, area, type_rent * multiplier, type_area)
        )
        .select(
            "nro_propiedad",
            "id_tipo_propiedad",
            rounded_quotient(rent, area).alias("own_ratio"),
            rounded_quotient(type_rent, type_area).alias("type_ratio"),
        )
    )
