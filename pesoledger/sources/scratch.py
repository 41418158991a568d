"""Persist intermediate results in shared storage that survives executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from pesoledger.sources.files import HadoopFileSystem


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="pesoledger-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/pesoledger-{uuid4().hex}"


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, preserving its partitioning and the row order within partitions."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialise(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so that Spark knows its actual size.

    The files are removed when the application ends.
    """
    scratch_dir = new_scratch_folder(df.sparkSession)
    df.write.parquet(scratch_dir)
    HadoopFileSystem(df.sparkSession, scratch_dir).remove_at_exit(scratch_dir)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_dir)
