"""Sort helpers for reports, treating null as larger than any other value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import spark_partition_id

from pesoledger.functions import ColumnOrName, as_column


def ascending(key: ColumnOrName) -> Column:
    return as_column(key).asc_nulls_last()


def descending(key: ColumnOrName) -> Column:
    return as_column(key).desc_nulls_first()


def sort_with_salt(df: DataFrame, *sort_cols: ColumnOrName) -> DataFrame:
    """Sort by non-unique keys, salting ties to avoid skew.

    Range partitioning sends all rows with equal keys to one task. Using the input partition ID as
    a tiebreaker splits them up and, unlike a random salt, is deterministic across task retries.
    """
    salted_df = df.withColumn("_origin", spark_partition_id())
    partitioned_df = salted_df.repartitionByRange(*sort_cols, "_origin")
    return partitioned_df.sortWithinPartitions(*sort_cols).drop("_origin")
