"""Read corpus tables stored as ``<table>.parquet`` in a directory accessible to Spark."""

from pyspark.sql import DataFrame, SparkSession

from pesoledger.operators.skew import estimated_bytes

# A file up to this size may be a single row group, which Spark reads in a single task.
ROW_GROUP_BYTES = 128 * 2**20

# Minimum amount of compressed text that justifies a separate task.
MIN_TASK_BYTES = 2**20


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table, repartitioning it across the available cores if it is a single small file."""
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    size_bytes = estimated_bytes(df)
    num_partitions = min(
        size_bytes // MIN_TASK_BYTES, spark.sparkContext.defaultParallelism
    )
    if (
        num_partitions > 1
        and size_bytes <= ROW_GROUP_BYTES
        and len(df.inputFiles()) == 1
    ):
        return df.repartition(num_partitions)
    return df
