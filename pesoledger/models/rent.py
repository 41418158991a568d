"""Linear regression of rent on area for each property type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, regr_slope, when

from pesoledger.functions.money import null_to_zero
from pesoledger.operators.skew import join_parent
from pesoledger.sources.extracts import read_extract
from pesoledger.sources.warehouse import Warehouse


def fit_rent_regressions(properties_df: DataFrame) -> DataFrame:
    """Fit a least-squares ``slope`` and ``intercept`` per type, using positive rents and areas.

    If all properties of a type have the same area, the slope is 0 and the intercept is their mean
    rent.
    """
    rent = col("valor_arriendo").cast("double")
    area = col("superficie").cast("double")
    slope = when(F.min(area) < F.max(area), regr_slope(rent, area)).otherwise(0.0)
    return (
        properties_df.filter(col("id_tipo_propiedad").isNotNull())
        .filter((col("valor_arriendo") > 0) & (col("superficie") > 0))
        .groupBy("id_tipo_propiedad")
        .agg(
            count("*").alias("training_rows"),
            slope.alias("slope"),
            (avg(rent) - slope * avg(area)).alias("intercept"),
        )
    )


def estimate_rents(properties_df: DataFrame, coefficients_df: DataFrame) -> DataFrame:
    """Predict each property's rent, or null if it lacks a fitted model or a positive area."""
    area = col("superficie")
    prediction = col("intercept") + col("slope") * area.cast("double")
    joined_df = join_parent(
        properties_df,
        coefficients_df,
        "id_tipo_propiedad",
        "left",
        spread_by=["nro_propiedad"],
    )
    return joined_df.select(
        "nro_propiedad",
        null_to_zero("training_rows").alias("training_rows"),
        "valor_arriendo",
        when(area > 0, prediction).alias("estimated_rent"),
    )


def rent_estimate(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fit and store a regression per property type, then estimate the rent of every property."""
    warehouse = warehouse or Warehouse.scratch(spark)
    properties_df = read_extract(spark, data_dir, "propiedad")
    return estimate_rents(
        properties_df,
        warehouse.rebuild("rent_lines", fit_rent_regressions(properties_df)),
    )
