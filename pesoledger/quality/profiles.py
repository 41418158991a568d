"""Table profiling with exact column statistics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import IntegralType, StructField, TimestampNTZType

from pesoledger.functions.money import sum_or_zero
from pesoledger.operators.stacking import union_with_label
from pesoledger.operators.tally import compute_partial_counts
from pesoledger.sources.extracts import read_extract
from pesoledger.sources.warehouse import Warehouse


def loan_table_stats(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store exact row, null and distinct counts and min/max values for the loan columns."""
    warehouse = warehouse or Warehouse.scratch(spark)
    statistics = column_statistics(read_extract(spark, data_dir, "prestamo"))
    return warehouse.rebuild("loan_statistics", statistics)


def column_statistics(df: DataFrame) -> DataFrame:
    """Return one row of exact statistics per column, with min/max for integers and timestamps.

    Each column is scanned and aggregated separately. With a columnar format this reads no more
    than a single pass, and it avoids the wide expanded rows of a multi-distinct aggregation.
    """
    return union_with_label(
        "column_name", {field.name: _profile_column(df, field) for field in df.schema}
    )


def _profile_column(df: DataFrame, field: StructField) -> DataFrame:
    def cast_if_type(name: str, source_type: type, target_type: str) -> Column:
        return (
            col(name) if isinstance(field.dataType, source_type) else lit(None)
        ).cast(target_type)

    is_null = col("least").isNull()
    return compute_partial_counts(df, [field.name]).agg(
        sum_or_zero("rows").alias("row_count"),
        sum_or_zero(when(is_null, col("rows"))).alias("null_count"),
        sum_or_zero(when(~is_null, col("values"))).alias("distinct_count"),
        F.min(cast_if_type("least", IntegralType, "long")).alias("min_id"),
        F.max(cast_if_type("greatest", IntegralType, "long")).alias("max_id"),
        F.min(cast_if_type("least", TimestampNTZType, "timestamp_ntz")).alias(
            "min_time"
        ),
        F.max(cast_if_type("greatest", TimestampNTZType, "timestamp_ntz")).alias(
            "max_time"
        ),
    )
