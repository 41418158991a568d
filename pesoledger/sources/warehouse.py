"""Storage locations and catalog registration for an owner's tables."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import AtomicType, DateType

from pesoledger.functions.dates import Period
from pesoledger.sources import catalog
from pesoledger.sources.catalog import identifier, quoted
from pesoledger.sources.conformity import DeclaredSchema
from pesoledger.sources.date_keys import period_condition
from pesoledger.sources.extracts import (
    catalog_name,
    check_extract,
    file_location,
    read_extract,
)
from pesoledger.sources.files import HadoopFileSystem, escape_glob
from pesoledger.sources.guards import (
    get_sentinel_defaults,
    backing_table_name,
    build_guarded_query,
    build_file_skipping_query,
)
from pesoledger.sources.names import PUBLIC, create_reader_session
from pesoledger.sources.register import ExtractFiles
from pesoledger.sources.schemas import LONG, SCHEMAS, TEXT, TIME, make_schema
from pesoledger.sources.scratch import new_scratch_folder
from pesoledger.sources.tables import StoredTable

ORPHAN_FOLDERS_SCHEMA = make_schema(folder=TEXT, files=LONG, bytes=LONG)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Warehouse:
    """A directory of stored tables and the catalog namespace in which they are registered.

    Source extracts are registered separately in ``<namespace>_sources``, and public aliases in the
    ``public`` namespace.
    """

    spark: SparkSession
    folder: str
    namespace: str = "pesoledger"
    public: str = PUBLIC
    # The version of each table that this instance last registered in the catalog.
    _named: dict[str, int] = field(
        default_factory=dict, init=False, compare=False, repr=False
    )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the shared directory, isolated from any earlier state.

        It has its own public namespace, so a trial run cannot overwrite aliases that readers use.
        """
        namespace = f"scratch_{uuid4().hex[:12]}"
        return cls(spark, new_scratch_folder(spark), namespace, f"{namespace}_public")

    def table(self, name: str) -> StoredTable:
        """Open the named table, which need not exist yet.

        Its catalog entry is updated after every commit. It is also synced on open, in case a job
        failed between commit and registration or the catalog is new.
        """
        table = StoredTable(
            self.spark, f"{self.folder}/{name}", partial(self._register, name)
        )
        if table.version.number > self._named.get(name, 0):
            self._register(name, table)
        return table

    def qualified(self, name: str) -> str:
        """Return the qualified name of a table or view, replacing subdirectory slashes with ``_``."""
        return f"{self.namespace}.{name.replace('/', '_')}"

    def read(self, name: str, session: SparkSession | None = None) -> DataFrame:
        """Read a table or view by its qualified name, using ``session`` if given."""
        return (session or self.spark).table(quoted(self.qualified(name)))

    def rebuild(
        self, name: str, df: DataFrame, partition_by: str | Sequence[str] = ()
    ) -> DataFrame:
        """Create or replace a table, and read it back by its qualified name."""
        table = self.table(name)
        partition_columns = (
            [partition_by] if isinstance(partition_by, str) else list(partition_by)
        )
        layout = (
            f"PARTITIONED BY ({', '.join(map(quoted, partition_columns))})"
            if partition_columns
            else ""
        )
        write_fn = partial(df.write.parquet, partitionBy=partition_columns or None)
        table.commit(table.draft_from(write_fn, df.schema, layout))
        return self.read(name)

    def rebuild_bucketed(
        self, name: str, df: DataFrame, key: str, num_buckets: int, origin: str = ""
    ) -> DataFrame:
        """Like ``rebuild``, but bucket by ``key`` so co-bucketed tables join without a shuffle."""
        table = self.table(name)

        def write_buckets(location: str) -> None:
            # Spark only writes buckets to catalog tables, so use a temporary staging table.
            staging_table = self._placed(f"{self.qualified(name)}_{uuid4().hex[:12]}")
            writer = (
                df.hint("rebalance", num_buckets, key)
                .write.bucketBy(num_buckets, key)
                .sortBy(key)
            )
            path = HadoopFileSystem(self.spark, location).absolute(location)
            writer.saveAsTable(quoted(staging_table), "parquet", path=path)
            catalog.drop_external(
                self.spark, staging_table, catalog.describe(self.spark, staging_table)
            )

        layout = f"CLUSTERED BY ({quoted(key)}) SORTED BY ({quoted(key)}) INTO {num_buckets:d} BUCKETS"
        table.commit(table.draft_from(write_buckets, df.schema, layout, origin))
        return self.read(name)

    def analyse(self, name: str) -> None:
        """Compute a rebuilt table's row count and column stats for ``create_cost_based_session``.

        TIMESTAMP_NTZ columns are skipped because Spark 4.1 fails when filtering on one that has
        statistics. Their date keys are used instead, and are the only columns worth the cost of a
        histogram: without one, a single date in the year 9999 would make every real year look empty.
        """
        table = quoted(self.qualified(name))
        schema = self.table(name).schema
        atomic_fields = [
            column for column in schema if isinstance(column.dataType, AtomicType)
        ]
        date_columns = [
            column.name for column in atomic_fields if column.dataType == DateType()
        ]
        other_columns = [
            column.name
            for column in atomic_fields
            if column.dataType not in (DateType(), TIME)
        ]
        session = create_reader_session(self.spark)
        for columns in filter(None, (other_columns, date_columns)):
            session.conf.set(
                "spark.sql.statistics.histogram.enabled", columns is date_columns
            )
            columns_sql = ", ".join(map(identifier, columns))
            session.sql(
                f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR COLUMNS {columns_sql}"
            )
        self.spark.catalog.refreshTable(table)

    def report_leftovers(self, name: str) -> None:
        """Write a table's orphan directories, with file counts and sizes, to ``<name>_leftovers``.

        The report is the input to a retention job. It is not created until orphans are first found.
        """
        fs = HadoopFileSystem(self.spark, self.folder)
        report_table = self.table(f"{name}_leftovers")
        orphans = [
            (folder, *fs.footprint(folder))
            for folder in self.table(name).unused_folders()
        ]
        if orphans:
            total_bytes = sum(size for _, _, size in orphans)
            _log.warning(
                "%s has %d bytes left in %d unused folders",
                name,
                total_bytes,
                len(orphans),
            )
        if orphans or report_table.exists:
            report_table.replace(
                self.spark.createDataFrame(orphans, ORPHAN_FOLDERS_SCHEMA).coalesce(1)
            )

    def register_extract(
        self, data_dir: str, table: str, exact_types: bool = False
    ) -> str:
        """Validate an extract and return its persistent catalog name, registering it if needed.

        Data is copied only for temporary views, which persistent objects cannot reference.
        """
        schema = check_extract(self.spark, data_dir, table, exact_types)
        if existing_name := catalog_name(data_dir, table):
            if not self.spark.catalog.getTable(quoted(existing_name)).isTemporary:
                return existing_name
            self.rebuild(f"copies/{table}", read_extract(self.spark, data_dir, table))
            return self.qualified(f"copies/{table}")
        name = self._refreshed(f"{self.namespace}_sources.{table}")
        location = file_location(data_dir, table)
        catalog.define_table(self.spark, name, schema, location, extract=table)
        return name

    def guarded_extract(self, data_dir: str, table: str) -> str:
        """Like ``register_extract``, but for use in views, which also pick up files added later.

        Reading a column that is missing from one of those files fails for any reader.
        """
        if catalog_name(data_dir, table):
            return self.register_extract(data_dir, table)
        view = f"{self.namespace}_guarded.{table}"
        declared = DeclaredSchema(table, check_extract(self.spark, data_dir, table))
        self.guard_files(view, declared, file_location(data_dir, table))
        return view

    def guarded_period(
        self, data_dir: str, table: str, time_column: str, period: Period
    ) -> str | None:
        """Create a view of the ``guarded_extract`` rows whose ``time_column`` is in ``period``.

        The view skips files currently known to be outside the period, and reads any that are added
        or modified later. Returns None without creating a view if no files can be skipped.
        """
        if catalog_name(data_dir, table):
            return None
        declared = DeclaredSchema(table, SCHEMAS[table])
        extract_files = ExtractFiles(
            self.spark, file_location(data_dir, table), declared
        )
        if not (skipped_files := extract_files.skippable(time_column, period)):
            return None
        schema = extract_files.check()
        base_view = self.guarded_extract(data_dir, table)
        backing_table = backing_table_name(base_view)
        view = f"{base_view}_{time_column}_{_period_suffix(period)}"
        subquery = build_file_skipping_query(table, schema, skipped_files).format(
            files=quoted(backing_table)
        )
        query = f"SELECT * FROM ({subquery}) WHERE {period_condition(schema.names, time_column, period)}"
        catalog.define_view(self.spark, view, query, [backing_table])
        return view

    def guard_files(
        self,
        view: str,
        declared: DeclaredSchema,
        location: str,
        rejected_files: Sequence[Row] = (),
        registry: str = "",
    ) -> None:
        """Define ``view`` over an extract's files, excluding those rejected by its registry."""
        backing_table = self._refreshed(backing_table_name(view))
        catalog.define_table(
            self.spark,
            backing_table,
            declared.schema,
            location,
            defaults=get_sentinel_defaults(declared.schema),
            extract=declared.name,
            register=registry,
        )
        query = build_guarded_query(
            declared.name, declared.schema, rejected_files
        ).format(files=quoted(backing_table))
        catalog.define_view(self.spark, view, query, [backing_table])

    def create_view(self, name: str, query: str, **relations: str) -> str:
        """Create or replace a view, and return its qualified name.

        The query references each of the registered ``relations`` with a ``{keyword}`` placeholder.
        The view stores neither rows nor a file list, so it reflects their contents at read time.
        """
        view_sql = query.format(
            **{key: quoted(relation) for key, relation in relations.items()}
        )
        catalog.define_view(
            self.spark, self._placed(self.qualified(name)), view_sql, relations.values()
        )
        return self.qualified(name)

    def drop_view(self, name: str) -> None:
        """Drop a view created by ``create_view``, if it exists."""
        self.spark.sql(f"DROP VIEW IF EXISTS {quoted(self.qualified(name))}")

    def publish(self, name: str, target: str) -> str:
        """Create or replace a public alias for ``target``, and return its qualified name."""
        public_name = self._placed(f"{self.public}.{name}")
        catalog.define_view(
            self.spark, public_name, f"SELECT * FROM {quoted(target)}", [target]
        )
        return public_name

    def drop_names(self, name: str) -> None:
        """Drop the temporary view and public alias with this name, if they exist."""
        self.spark.catalog.dropTempView(name)
        self.spark.sql(f"DROP VIEW IF EXISTS {quoted(f'{self.public}.{name}')}")

    def _register(self, name: str, table: StoredTable) -> None:
        """Register a single-directory table as an external table, and any other as a view.

        An existing view remains a view, so the catalog entry never has to be dropped.
        """
        qualified_name = self._placed(self.qualified(name))
        layout = table.version.layout
        if (
            table.is_one_folder
            and catalog.describe(self.spark, qualified_name).get("type") != "VIEW"
        ):
            catalog.define_table(
                self.spark, qualified_name, table.schema, *table.locations, layout
            )
        else:
            catalog.define_view(
                self.spark, qualified_name, _build_snapshot_query(table)
            )
        self._named[name] = table.version.number

    def _refreshed(self, name: str) -> str:
        """Like ``_placed``, but also invalidate the session's cached file listing for the table."""
        if self.spark.catalog.tableExists(quoted(self._placed(name))):
            self.spark.catalog.refreshTable(quoted(name))
        return name

    def _placed(self, name: str) -> str:
        """Ensure the namespace of a qualified name exists, and return the name."""
        namespace = name.rpartition(".")[0]
        catalog.create_namespace(
            self.spark, namespace, f"{self.folder}/_namespaces/{namespace}"
        )
        return name


def _period_suffix(period: Period) -> str:
    """Format the period as a name suffix, such as ``20230101_20240101``."""
    return "_".join(
        f"{bound:%Y%m%d}" + f"{bound:%H%M%S%f}".rstrip("0") for bound in period
    )


def _build_snapshot_query(table: StoredTable) -> str:
    """Build the SQL query that reads the table's current data directories."""
    if not table.locations:
        row_type = f"STRUCT<{table.schema.toNullable().toDDL()}>"
        return f"SELECT inline(CAST(array() AS ARRAY<{row_type}>))"
    base_path = escape_glob(
        HadoopFileSystem(table.spark, table.folder).absolute(table.folder)
    )
    path_glob = f"{base_path}/{{{','.join(table.version.parts.values())}}}"
    columns_sql = ", ".join(map(identifier, table.schema.names))
    return f"SELECT {columns_sql} FROM parquet.{identifier(path_glob)}"
