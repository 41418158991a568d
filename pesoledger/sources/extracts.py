"""Read the source extracts.

``data_dir`` is a directory containing a ``<table>.parquet`` file or directory for each extract.
Use ``catalog:<namespace>`` to read that namespace's tables or views instead.
"""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, xxhash64
from pyspark.sql.types import StructType

from pesoledger.functions.dates import Period
from pesoledger.sources.catalog import extract_location, quoted
from pesoledger.sources.conformity import DeclaredSchema, flatten_field_types
from pesoledger.sources.date_keys import filter_to_period
from pesoledger.sources.files import HadoopFileSystem, escape_glob
from pesoledger.sources.footers import (
    FILE_IDENTITY_COLUMNS,
    FileListing,
    is_among_files,
)
from pesoledger.sources.register import ExtractFiles
from pesoledger.sources.schemas import LONG, SCHEMAS, TEXT, make_schema

CATALOG_PREFIX = "catalog:"

# Cap the micro-batch size to limit the work lost if a stream stops while processing a backlog.
MAX_BATCH_BYTES = 2**40

FILES_SCHEMA = make_schema(uri=TEXT, size=LONG)

# Views do not expose the file metadata of their underlying tables.
_VIEW_FILE_URI_SQL = "regexp_replace(input_file_name(), '^file:/+', 'file:/')"


def read_extract(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an extract with its declared schema, ignoring any extra columns.

    Narrower types are widened, for example from date to timestamp.
    """
    return read_declared(spark, data_dir, _declared(table))


def read_declared(
    spark: SparkSession, data_dir: str, declared: DeclaredSchema
) -> DataFrame:
    """Read a table like ``read_extract``, using a caller-supplied schema."""
    _check_schema(spark, data_dir, declared)
    return _read(spark, data_dir, declared.name, declared.schema)


def read_period(
    spark: SparkSession, data_dir: str, table: str, time_col: str, period: Period
) -> DataFrame:
    """Read the extract's rows whose ``time_col`` is in the period.

    Files entirely outside the period are skipped, and any date keys prune data within the rest.
    In a catalog, only registered extracts support this file skipping; other tables need date keys.
    """
    if name := catalog_name(data_dir, table):
        df = _read(spark, data_dir, table, check_extract(spark, data_dir, table))
        if location := extract_location(spark, name, table):
            files = ExtractFiles(spark, location, _declared(table))
            files.check()
            df = df.filter(files.may_hold(time_col, period))
    else:
        files = ExtractFiles(spark, file_location(data_dir, table), _declared(table))
        df = _read(spark, data_dir, table, files.check()).filter(
            files.may_hold(time_col, period)
        )
    return _select_schema_columns(
        filter_to_period(df, time_col, period), SCHEMAS[table]
    )


def extract_files(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Return the ``uri`` and ``size`` of each of the extract's data files."""
    if name := catalog_name(data_dir, table):
        location = [
            escape_glob(unquote(uri)) for uri in spark.table(quoted(name)).inputFiles()
        ]
    else:
        location = _require_location(spark, data_dir, table)
    if not location:
        return spark.createDataFrame([], FILES_SCHEMA).filter(lit(False))
    return FileListing(spark, location).files.select(*FILES_SCHEMA.names)


def extract_digest(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return a fingerprint of the extract's files for change detection; empty for catalog tables."""
    if catalog_name(data_dir, table):
        return ""
    files_df = FileListing(spark, _require_location(spark, data_dir, table)).files
    file_count, hash_sum = files_df.agg(
        count("*"), F.sum(xxhash64(*FILE_IDENTITY_COLUMNS).cast("decimal(20)"))
    ).first()
    return f"{file_count}:{hash_sum}"


def read_files(
    spark: SparkSession, data_dir: str, table: str, files_df: DataFrame
) -> DataFrame:
    """Read the extract files listed in the ``uri`` column of ``files_df``, keeping any date keys.

    A catalog table that is not backed by files is read in full.
    """
    df = _read(spark, data_dir, table, check_extract(spark, data_dir, table))
    if not catalog_name(data_dir, table):
        return df.filter(is_among_files(files_df))
    return (
        df
        if files_df.isEmpty()
        else df.filter(is_among_files(files_df, _VIEW_FILE_URI_SQL))
    )


def stream_extract(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the extract as a stream of existing and newly arriving files."""
    check_extract(spark, data_dir, table)
    # By default, Spark ignores new files modified over a week before the newest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    if name := catalog_name(data_dir, table):
        return reader.table(quoted(name)).to(SCHEMAS[table])
    location = file_location(data_dir, table)
    if HadoopFileSystem(spark, location).is_file(location):
        # File streams treat a plain path as a directory, but a glob can match a single file.
        location = f"{data_dir}/{{{table}.parquet}}"
    return reader.schema(SCHEMAS[table]).parquet(location).select(*SCHEMAS[table].names)


def check_extract(
    spark: SparkSession, data_dir: str, table: str, exact_types: bool = False
) -> StructType:
    """Validate every file in the extract, and return its declared schema plus any date keys found.

    Raises ``SchemaMismatch``, naming the file and columns, if a column is missing or its type cannot
    be widened (or differs at all, with ``exact_types``). Spark would read a missing column as nulls,
    which reports cannot distinguish from real nulls. For catalog tables, only the catalog schema is
    validated.
    """
    return _check_schema(spark, data_dir, _declared(table), exact_types)


def catalog_name(data_dir: str, table: str) -> str | None:
    """Return the extract's qualified name if ``data_dir`` is a catalog namespace, otherwise None."""
    if not str(data_dir).startswith(CATALOG_PREFIX):
        return None
    return f"{data_dir.removeprefix(CATALOG_PREFIX)}.{table}"


def file_location(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def _require_location(spark: SparkSession, data_dir: str, table: str) -> str:
    location = file_location(data_dir, table)
    if not HadoopFileSystem(spark, location).exists(location):
        raise FileNotFoundError(f"extract {table} is not at {location}")
    return location


def _read(
    spark: SparkSession, data_dir: str, table: str, schema: StructType
) -> DataFrame:
    if name := catalog_name(data_dir, table):
        return spark.table(quoted(name)).to(schema)
    # Spark appends any discovered partition columns to the supplied schema.
    return _select_schema_columns(
        spark.read.schema(schema).parquet(file_location(data_dir, table)), schema
    )


def _select_schema_columns(df: DataFrame, schema: StructType) -> DataFrame:
    return df if df.columns == schema.names else df.select(*schema.names)


def _declared(table: str) -> DeclaredSchema:
    return DeclaredSchema(table, SCHEMAS[table])


def _check_schema(
    spark: SparkSession,
    data_dir: str,
    declared: DeclaredSchema,
    exact_types: bool = False,
) -> StructType:
    if name := catalog_name(data_dir, declared.name):
        return declared.check(
            {name: flatten_field_types(spark.table(quoted(name)).schema)}, exact_types
        )
    return ExtractFiles(spark, file_location(data_dir, declared.name), declared).check(
        exact_types
    )
