"""Helpers for running vectorised text functions in Spark's Python workers."""

import io
from collections.abc import Callable
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable
from zipfile import ZipFile

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from pesoledger.llm.texts import iter_slices
from pesoledger.sources.files import HadoopFileSystem
from pesoledger.sources.scratch import new_scratch_folder

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors and cap the Arrow batch size unless already configured.

    A worker needs tens of times the batch size in memory, outside the executor's heap.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    _ship_library(spark.sparkContext)


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name), lit("")))


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to the sanitised ``text`` column as an Arrow UDF, one slice at a time."""
    prepare_workers(spark)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[text_slice]) for text_slice in iter_slices(texts)]
        )

    return arrow_udf(process_batch, return_type)(sanitize_text())


@cache
def _ship_library(context: SparkContext) -> None:
    def add_to_archive(folder: Traversable, path: str) -> None:
        for entry in folder.iterdir():
            if entry.is_dir():
                add_to_archive(entry, f"{path}/{entry.name}")
            elif entry.name.endswith(".py"):
                archive.writestr(f"{path}/{entry.name}", entry.read_bytes())

    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        add_to_archive(files("pesoledger"), "pesoledger")
    spark = SparkSession.active()
    zip_path = f"{new_scratch_folder(spark)}.zip"
    fs = HadoopFileSystem(spark, zip_path)
    fs.create_bytes(zip_path, buffer.getvalue())
    fs.remove_at_exit(zip_path)
    context.addPyFile(fs.absolute(zip_path))
