"""List the files of a Parquet table and read their footers, on any file system Spark supports.

Spark infers a table's schema from a single file. To get every file's schema, the executors read the
footers with Arrow, directly accessing the storage behind a mount table such as ``viewfs://``. If
Arrow cannot access that storage, they fall back to Spark, which reads each file in full.
"""

from functools import cached_property, lru_cache, partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    least,
    length,
    substr,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from pesoledger.sources import footer_format
from pesoledger.sources.files import HadoopFileSystem, plain_uri
from pesoledger.sources.footer_format import (
    describe_files,
    parse_footer,
    describe_tails,
)
from pesoledger.sources.scratch import materialise

cloudpickle.register_pickle_by_value(footer_format)

ENTRY = from_arrow_schema(footer_format.ENTRY_SCHEMA, prefer_timestamp_ntz=True)

# SQL expressions that uniquely identify a file and its version. Valid for any file source.
FILE_IDENTITY_COLUMNS = {
    "uri": "_metadata.file_path",
    "size": "_metadata.file_size",
    "modified": "unix_millis(_metadata.file_modification_time)",
}

# Up to this many footers are read on the driver, without starting a Spark job.
MAX_INDIVIDUAL_FILE_LOOKUPS = 8
FILES_PER_TASK = 256

# Spark loads a binary file as a single value. For larger files, the driver reads only the footer.
MAX_FETCHED_BYTES = 2**30

# A Parquet file ends with a 4-byte footer length followed by a 4-byte magic number.
_TRAILER_BYTES = 8


class FileListing:
    """A snapshot of the files that Spark's readers find at a location.

    If given a list of locations, only ``files`` is supported.
    """

    def __init__(self, spark: SparkSession, location: str | list[str]) -> None:
        self.spark, self.location = spark, location
        self._contents = spark.read.load(location, "binaryFile")
        self.count = len(self._contents._jdf.inputFiles())

    @cached_property
    def files(self) -> DataFrame:
        """The URI, size and modification time of each file."""
        identity_cols = (
            F.expr(expr).alias(name) for name, expr in FILE_IDENTITY_COLUMNS.items()
        )
        return self._contents.select(*identity_cols).coalesce(self._tasks)

    @property
    def folder_columns(self) -> StructType:
        """The partition columns inferred from directory names."""
        return self._contents.drop(
            "path", "modificationTime", "length", "content"
        ).schema

    def few_footers(self) -> list[dict] | None:
        """Read every file's footer on the driver, or return None if there are too many files."""
        if self.count > MAX_INDIVIDUAL_FILE_LOOKUPS:
            return None
        uris = map(plain_uri, self._contents.inputFiles())
        entries = (
            footer_of(self.spark, unquote(uri)) | {"uri": uri} for uri in sorted(uris)
        )
        # Spark's readers skip zero-byte files.
        return [entry for entry in entries if entry["size"]]

    def footers(self, files: DataFrame) -> DataFrame:
        """Return footer metadata, in the ``ENTRY`` schema, for a subset of the listed files."""
        if (
            len(first_files := files.take(MAX_INDIVIDUAL_FILE_LOOKUPS + 1))
            <= MAX_INDIVIDUAL_FILE_LOOKUPS
        ):
            return self._read_singly(first_files)
        read_footers = partial(
            describe_files,
            HadoopFileSystem(self.spark, self.location).mount(self.location),
        )
        arrow_footers_df = materialise(
            files.repartition(self._tasks).mapInArrow(read_footers, ENTRY)
        )
        fallback_df = arrow_footers_df.where(col("fields").isNull()).select(
            *FILE_IDENTITY_COLUMNS
        )
        if fallback_df.isEmpty():
            return arrow_footers_df
        within_size_limit = col("size") <= MAX_FETCHED_BYTES
        return (
            arrow_footers_df.where(col("fields").isNotNull())
            .union(
                materialise(
                    self._read_through_spark(fallback_df.where(within_size_limit))
                )
            )
            .union(self._read_singly(fallback_df.where(~within_size_limit).collect()))
        )

    @property
    def _tasks(self) -> int:
        return self.count // FILES_PER_TASK + 1

    def _read_singly(self, files: list) -> DataFrame:
        entries = [
            footer_of(self.spark, unquote(file.uri)) | file.asDict() for file in files
        ]
        return self.spark.createDataFrame(
            pa.Table.from_pylist(entries, footer_format.ENTRY_SCHEMA), ENTRY
        )

    def _read_through_spark(self, files: DataFrame) -> DataFrame:
        content = col("content")
        big_endian_bytes = (
            substring(content, offset - _TRAILER_BYTES, 1) for offset in (3, 2, 1, 0)
        )
        footer_length = conv(F.hex(concat(*big_endian_bytes)), 16, 10).try_cast("long")
        tail_length = least(footer_length + _TRAILER_BYTES, length(content)).cast("int")
        identity_cols = (
            F.expr(expr).alias(name) for name, expr in FILE_IDENTITY_COLUMNS.items()
        )
        return (
            self._contents.where(is_among_files(files))
            .select(*identity_cols, substr(content, -tail_length).alias("tail"))
            .mapInArrow(describe_tails, ENTRY)
        )


def is_among_files(files: DataFrame, uri: str = FILE_IDENTITY_COLUMNS["uri"]) -> Column:
    """Build a predicate that prunes a scan to the URIs in ``files``.

    It stores an 8-byte hash per file, which is small compared with Spark's own file index. Passing
    a different SQL expression as ``uri`` selects the same rows but disables file pruning.
    """
    hashes = files.select(xxhash64("uri")).toArrow()[0].to_pylist()
    hashes_sql = ", ".join(f"{value}L" for value in hashes)
    return F.expr(f"xxhash64({uri}) IN ({hashes_sql})" if hashes_sql else "false")


def footer_of(spark: SparkSession, location: str) -> dict:
    """Return one file's footer metadata, cached until the file changes."""
    return _read_footer(
        spark, location, *HadoopFileSystem(spark, location).stamp(location)
    )


@lru_cache(maxsize=1024)
def _read_footer(spark: SparkSession, location: str, size: int, modified: int) -> dict:
    fs = HadoopFileSystem(spark, location)
    trailer = fs.read_bytes(location, max(size - _TRAILER_BYTES, 0))
    tail_length = int.from_bytes(trailer[:4], "little") + _TRAILER_BYTES
    has_valid_trailer = trailer.endswith(b"PAR1") and tail_length <= size
    tail = fs.read_bytes(location, size - tail_length) if has_valid_trailer else trailer
    return {"size": size} | parse_footer(tail)
