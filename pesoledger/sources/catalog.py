"""Manage persistent catalog tables and views. All statements here are metadata-only."""

import json
from collections.abc import Iterable, Mapping
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pesoledger.sources.conformity import DeclaredSchema
from pesoledger.sources.files import HadoopFileSystem
from pesoledger.sources.footers import FileListing
from pesoledger.sources.register import ExtractFiles, FileRegistry
from pesoledger.sources.schemas import SCHEMAS
from pesoledger.sources.tables import StoredTable

# Table properties that store a view's dependencies and a table's schema and layout.
_READS_PROPERTY = "pesoledger.reads"
_SHAPE_PROPERTY = "pesoledger.shape"

# For tables over delivered files: the extract name and the file registry location, if any.
_EXTRACT_PROPERTY = "pesoledger.extract"
_REGISTRY_PROPERTY = "pesoledger.register"

# The metastore may reject concurrent attempts to create the same namespace.
_NAMESPACE_LOCK = Lock()


def quoted(name: str) -> str:
    """Quote each part of a possibly qualified name for safe use in SQL."""
    return ".".join(map(identifier, name.split(".")))


def identifier(text: str) -> str:
    return "`" + text.replace("`", "``") + "`"


def sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    with _NAMESPACE_LOCK:
        if not spark.catalog.databaseExists(quoted(namespace)):
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quoted(namespace)} {_location(spark, location)}"
            )


def define_view(
    spark: SparkSession, name: str, query: str, dependencies: Iterable[str] = ()
) -> None:
    """Create a view, or alter an existing one in place so that it stays available.

    ``dependencies`` lists the tables and views in the query, for use by ``refresh_and_read``.
    """
    query = query.strip()
    metadata = describe(spark, name)
    dependencies_json = json.dumps(sorted(dependencies))
    properties_clause = (
        f"TBLPROPERTIES ('{_READS_PROPERTY}' = {sql_literal(dependencies_json)})"
    )
    if metadata.get("type") != "VIEW":
        drop_external(spark, name, metadata)
        spark.sql(
            f"CREATE VIEW {quoted(name)} WITH SCHEMA EVOLUTION {properties_clause} AS {query}"
        )
        return
    if metadata["view_text"] != query:
        spark.sql(f"ALTER VIEW {quoted(name)} AS {query}")
    if _get_table_property(metadata, _READS_PROPERTY) != dependencies_json:
        spark.sql(f"ALTER VIEW {quoted(name)} SET {properties_clause}")


def define_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    layout: str = "",
    *,
    defaults: Mapping[str, str] | None = None,
    extract: str = "",
    register: str = "",
) -> None:
    """Create or update an external Parquet table; ``layout`` is its partition or bucket clause.

    Changing only the location of an unpartitioned table takes a single statement. Other changes
    create a staging table, which is renamed right after the old table is dropped.
    ``extract`` and ``register`` (the file registry directory) tell ``refresh_and_read`` how to
    validate new files.
    """
    metadata = describe(spark, name)
    table = quoted(name)
    table_ddl = f"({_columns_ddl(schema, defaults)}) USING parquet {layout}"
    register = register and HadoopFileSystem(spark, register).absolute(register)
    properties = {
        _SHAPE_PROPERTY: table_ddl,
        _EXTRACT_PROPERTY: extract,
        _REGISTRY_PROPERTY: register,
    }
    properties_match = all(
        (_get_table_property(metadata, key) or "") == value
        for key, value in properties.items()
    )
    is_partitioned = layout.startswith("PARTITIONED")
    if properties_match and _location(spark, metadata["location"]) == _location(
        spark, location
    ):
        return
    if properties_match and not is_partitioned:
        spark.sql(f"ALTER TABLE {table} SET {_location(spark, location)}")
        return
    staging_table = (
        quoted(f"{name}_{uuid4().hex[:12]}") if metadata or is_partitioned else table
    )
    _require_external(name, metadata)
    assignments = ", ".join(
        f"'{key}' = {sql_literal(value)}" for key, value in properties.items() if value
    )
    properties_clause = f"TBLPROPERTIES ({assignments})"
    spark.sql(
        f"CREATE TABLE {staging_table} {table_ddl} {_location(spark, location)} {properties_clause}"
    )
    if is_partitioned:
        spark.catalog.recoverPartitions(staging_table)
    if staging_table != table:
        drop_external(spark, name, metadata)
        spark.sql(f"ALTER TABLE {staging_table} RENAME TO {table}")


def drop_external(spark: SparkSession, name: str, metadata: dict) -> None:
    """Drop the external table described by ``metadata``, if any, without deleting its files."""
    _require_external(name, metadata)
    if metadata:
        spark.sql(f"DROP TABLE {quoted(name)}")


def describe(spark: SparkSession, name: str) -> dict:
    """Return catalog metadata for a table or view, or an empty dict if it does not exist."""
    if not spark.catalog.tableExists(quoted(name)):
        return {}
    return json.loads(
        spark.sql(f"DESCRIBE EXTENDED {quoted(name)} AS JSON").collect()[0][0]
    )


def extract_location(spark: SparkSession, name: str, extract: str) -> str | None:
    """Return the table's location if it is registered for ``extract``, otherwise None."""
    metadata = describe(spark, name)
    return (
        metadata["location"]
        if _get_table_property(metadata, _EXTRACT_PROPERTY) == extract
        else None
    )


def refresh_and_read(spark: SparkSession, name: str) -> DataFrame:
    """Read the current rows of a table or view, even if this session has read it before.

    Spark caches a table's file listing on first read, so the underlying tables are refreshed.
    New files in any underlying extract are validated as they would be for a report: an invalid
    file raises ``SchemaMismatch`` naming the file and the offending fields.
    """
    for relation, metadata in resolve_dependencies(spark, name).items():
        if not _get_table_property(metadata, _READS_PROPERTY):
            spark.catalog.refreshTable(quoted(relation))
            _check_files(spark, metadata)
    return spark.table(quoted(name))


def resolve_dependencies(spark: SparkSession, name: str) -> dict[str, dict]:
    """Return catalog metadata for a relation and its transitive dependencies, keyed by name."""
    pending, resolved = [name], {}
    while pending:
        if (relation := pending.pop()) not in resolved:
            resolved[relation] = describe(spark, relation)
            pending += json.loads(
                _get_table_property(resolved[relation], _READS_PROPERTY) or "[]"
            )
    return resolved


def _check_files(spark: SparkSession, metadata: dict) -> None:
    if not (extract := _get_table_property(metadata, _EXTRACT_PROPERTY)):
        return
    declared = DeclaredSchema(extract, SCHEMAS[extract])
    location = metadata["location"]
    if registry_dir := _get_table_property(metadata, _REGISTRY_PROPERTY):
        registry = FileRegistry(
            StoredTable(spark, registry_dir), FileListing(spark, location), declared
        )
        registry.check_arrivals()
    else:
        ExtractFiles(spark, location, declared).check()


def _columns_ddl(schema: StructType, defaults: Mapping[str, str] | None) -> str:
    if not defaults:
        return schema.toNullable().toDDL()
    clauses = {name: f" DEFAULT {value}" for name, value in defaults.items()}
    return ", ".join(
        f"{identifier(field.name)} {field.dataType.simpleString()}{clauses.get(field.name, '')}"
        for field in schema
    )


def _require_external(name: str, metadata: dict) -> None:
    if metadata and metadata.get("type") != "EXTERNAL":
        raise ValueError(f"{name} exists and is not an external table")


def _get_table_property(metadata: dict, key: str) -> str | None:
    return metadata.get("table_properties", {}).get(key)


def _location(spark: SparkSession, location: str) -> str:
    """Build a LOCATION clause with a fully qualified path.

    The catalog would resolve a relative path against its own directory.
    """
    return (
        f"LOCATION {sql_literal(HadoopFileSystem(spark, location).absolute(location))}"
    )
