"""Ingest extract deliveries in place, without copying, moving or modifying any file.

Reports fail on an invalid file. Ingestion instead marks it as rejected and continues: the extract's
view excludes it until it is redelivered. A delivery is either a file directly under the extract's
directory or a partition directory such as ``delivery=2024-04``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    regexp_replace,
    replace,
    split,
    url_decode,
)

from pesoledger.functions.dates import Period
from pesoledger.sources.catalog import quoted
from pesoledger.sources.conformity import DeclaredSchema
from pesoledger.sources.extracts import catalog_name, file_location
from pesoledger.sources.files import HadoopFileSystem
from pesoledger.sources.footers import (
    FILE_IDENTITY_COLUMNS,
    FileListing,
    is_among_files,
)
from pesoledger.sources.guards import backing_table_name, guarded_columns
from pesoledger.sources.register import FileRegistry, overlaps
from pesoledger.sources.schemas import SCHEMAS, SchemaMismatch
from pesoledger.sources.warehouse import Warehouse

# The view definition lists every rejected file. Exceeding this means the feed itself is broken.
MAX_REJECTED_FILES = 10_000


@dataclass(frozen=True)
class DeliveryTracker:
    """Tracks the deliveries in an extract's directory using a warehouse's file registry."""

    warehouse: Warehouse
    data_dir: str
    extract: str

    def __post_init__(self) -> None:
        if catalog_name(self.data_dir, self.extract):
            raise ValueError(
                f"{self.data_dir} is not a folder to which files are delivered"
            )

    @property
    def view(self) -> str:
        """The qualified name of the view that excludes rejected files.

        New deliveries are visible immediately. An invalid one fails queries until ingestion
        rejects it.
        """
        return f"{self.warehouse.namespace}_accepted.{self.extract}"

    def take_in(self) -> int:
        """Validate new and modified files, and return the 1-based ingestion run number."""
        spark = self.warehouse.spark
        table = self.warehouse.table(self._register_name)
        declared = DeclaredSchema(self.extract, SCHEMAS[self.extract])
        registry = FileRegistry(table, FileListing(spark, self._location), declared)
        draft = registry.draft()
        invalid_df = registry.entries.filter(col("problem").isNotNull()).select(
            *FILE_IDENTITY_COLUMNS, "problem"
        )
        rejected = sorted(invalid_df.take(MAX_REJECTED_FILES + 1))
        if len(rejected) > MAX_REJECTED_FILES:
            raise SchemaMismatch(
                f"over {MAX_REJECTED_FILES} faulty files: {rejected[0].problem}"
            )
        # Update the view first. If the job stops before the commit, the files remain unvalidated.
        self.warehouse.guard_files(
            self.view, declared, self._location, rejected, table.folder
        )
        table.commit(draft)
        return table.version.number

    def register(self) -> DataFrame:
        """Return one row per file found by the last run, with its ``delivery`` name."""
        registry_df = self.warehouse.read(self._register_name)
        return registry_df.withColumn("delivery", self._delivery(col("uri")))

    def read_period(self, time_col: str, period: Period) -> DataFrame:
        """Read accepted rows whose ``time_col`` is in the period, adding a ``delivery`` column.

        Only files whose registered time range overlaps the period are opened.
        """
        matching_files_df = self.register().filter(
            col("problem").isNull() & overlaps(time_col, period)
        )
        columns = map(expr, guarded_columns(self.extract, SCHEMAS[self.extract]))
        return (
            self.warehouse.spark.table(quoted(backing_table_name(self.view)))
            .filter(is_among_files(matching_files_df))
            .select(
                *columns,
                self._delivery(expr(FILE_IDENTITY_COLUMNS["uri"])).alias("delivery"),
            )
            .filter(period.holds(time_col))
        )

    @property
    def _location(self) -> str:
        return file_location(self.data_dir, self.extract)

    @property
    def _register_name(self) -> str:
        return f"files/{self.extract}"

    def _delivery(self, uri: Column) -> Column:
        base_path = HadoopFileSystem(self.warehouse.spark, self._location).absolute(
            self._location
        )
        path_segment = split(uri, "/")[base_path.count("/") + 1]
        name = regexp_replace(path_segment, r"^[^=]*=|\.parquet$", "")
        return url_decode(replace(name, lit("+"), lit("%2B")))
