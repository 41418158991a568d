"""A persistent registry of an extract's validated files, so that each footer is read only once.

The registry has one row per file: its footer metadata, the registry version that validated it, and
whether it matches the declared schema. A file is revalidated if its size or modification time changes.

It also stores each file's min/max for every timestamp column. Spark does not skip data on
TIMESTAMP_NTZ, but extracts tend to arrive in time order, so a report on a period can skip most files.
"""

import hashlib
import json
import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping
from contextlib import suppress
from datetime import datetime, timedelta
from threading import Lock
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    create_map,
    desc,
    expr,
    from_json,
    lit,
    map_contains_key,
    map_keys,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from pesoledger.functions.dates import Period, timestamp_ntz_lit
from pesoledger.sources.conformity import DeclaredSchema, Fields
from pesoledger.sources.files import HadoopFileSystem
from pesoledger.sources.footers import (
    ENTRY,
    FILE_IDENTITY_COLUMNS,
    FileListing,
    footer_of,
    is_among_files,
)
from pesoledger.sources.schemas import INT, TEXT, SchemaMismatch, make_schema
from pesoledger.sources.scratch import get_checkpoint_dir
from pesoledger.sources.tables import StagedWrite, StoredTable

# Config key for where reports store their registries. Falls back to the checkpoint directory.
REGISTRY_DIR_SETTING = "spark.pesoledger.registerDir"

# A file with a non-null ``problem`` is rejected.
REGISTRY_SCHEMA = StructType(
    [*ENTRY, *make_schema(checked_in=INT, problem=TEXT, missing_column=TEXT)]
)

# Each skipped file adds about 20 bytes to a view's SQL. Files over the limit are read and filtered.
MAX_SKIPPED_FILES = 50_000

# Prevent concurrent steps from each reading the same new footers.
_UPDATE_LOCKS = defaultdict(Lock)

_log = logging.getLogger(__name__)


def overlaps(time_col: str, period: Period) -> Column:
    """Return whether a registered file has a min/max for ``time_col`` that overlaps the period."""
    bounds = col("ranges")[time_col]
    overlaps_period = (bounds["least"] < timestamp_ntz_lit(period.end)) & (
        bounds["greatest"] >= timestamp_ntz_lit(period.start)
    )
    return coalesce(overlaps_period, lit(False))


class FileRegistry:
    """The registry stored in ``table``, compared against the current file listing."""

    def __init__(
        self, table: StoredTable, listing: FileListing, declared: DeclaredSchema
    ) -> None:
        self.table = table
        self._listing = listing
        self._declared = declared
        self._in_folders = declared.in_folders(listing.folder_columns)
        # If the registry's data has been deleted, the only cost is rereading the footers.
        is_intact = all(
            map(HadoopFileSystem(table.spark, table.folder).exists, table.locations)
        )
        self.entries = table.read() if table.exists and is_intact else None

    def draft(self) -> StagedWrite:
        """Validate new and changed files and stage the updated registry for commit."""
        next_version = self.table.version.number + 1
        footers_df = self._listing.footers(self._unchecked())
        entries_df = self._judged(
            footers_df.withColumn("checked_in", lit(next_version))
        )
        if self.entries is not None:
            unchanged_df = self.entries.join(
                self._listing.files, list(FILE_IDENTITY_COLUMNS), "left_semi"
            )
            entries_df = entries_df.unionByName(unchanged_df)
        staged_write = self.table.draft_replace(
            entries_df.hint("rebalance").to(REGISTRY_SCHEMA)
        )
        self.entries = self.table.read_draft(staged_write)
        _log.info("checked the new files in %s", self._listing.location)
        return staged_write

    def kinds(self) -> list[dict] | None:
        """Return one listed file per distinct schema, or None if any file is not yet validated."""
        if self.entries is None:
            return None
        representatives = _get_representative_entries(
            self._listing.files.join(self.entries, list(FILE_IDENTITY_COLUMNS), "left")
        )
        return (
            representatives
            if all(entry["fields"] or entry["error"] for entry in representatives)
            else None
        )

    def check_arrivals(self) -> None:
        """Raise ``SchemaMismatch`` if any unregistered file fails validation."""
        representatives = _get_representative_entries(
            self._listing.footers(self._unchecked())
        )
        self._declared.check(_fields_by_file(representatives, self._in_folders))

    def may_hold(self, time_col: str, period: Period) -> Column:
        """Build a predicate that prunes files whose ``time_col`` range is outside the period."""
        skippable_df = self.outside(time_col, period)
        return is_among_files(
            self._listing.files.join(
                skippable_df, list(FILE_IDENTITY_COLUMNS), "left_anti"
            )
        )

    def outside(self, time_col: str, period: Period) -> DataFrame:
        """Return the registered files known to have no ``time_col`` values in the period."""
        is_range_known = map_contains_key("ranges", time_col) | (col("row_count") == 0)
        return self.entries.filter(is_range_known & ~overlaps(time_col, period))

    def _unchecked(self) -> DataFrame:
        if self.entries is None:
            return self._listing.files
        return self._listing.files.join(
            self.entries, list(FILE_IDENTITY_COLUMNS), "left_anti"
        )

    def _judged(self, footers_df: DataFrame) -> DataFrame:
        """Add validation results, computed once per schema, and fill in missing min/max ranges."""
        time_cols = lit(self._declared.times).cast("array<string>")
        is_missing_range = size(array_except(time_cols, map_keys("ranges"))) > 0
        schemas_df = (
            footers_df.filter(col("fields").isNotNull())
            .select("fields", is_missing_range)
            .distinct()
        )
        errors_by_schema, has_all_ranges = {}, True
        for fields_json, needs_scan in schemas_df.collect():
            actual_fields = json.loads(fields_json) | self._in_folders
            if problems := self._declared.problems(actual_fields):
                missing_columns = ", ".join(self._declared.missing(actual_fields))
                errors_by_schema[fields_json] = {
                    "problem": "; ".join(problems),
                    "missing": missing_columns or None,
                }
            elif needs_scan:
                has_all_ranges = False
        error_lookup = from_json(
            lit(json.dumps(errors_by_schema)), "map<string, map<string, string>>"
        )
        schema_error = error_lookup[col("fields")]
        problem = coalesce("error", schema_error["problem"])
        validated_df = footers_df.withColumns(
            {"problem": problem, "missing_column": schema_error["missing"]}
        )
        if has_all_ranges:
            return validated_df
        ranges_df = self._scanned_ranges(
            validated_df.filter(col("problem").isNull() & is_missing_range)
        )
        joined_df = validated_df.join(ranges_df, "uri", "left")
        return joined_df.withColumn("ranges", coalesce("scanned", "ranges")).drop(
            "scanned"
        )

    def _scanned_ranges(self, files: DataFrame) -> DataFrame:
        """Compute min/max ranges by scanning files that were written without statistics."""
        map_args = []
        for time_col in self._declared.times:
            bounds = struct(
                F.min(time_col).alias("least"), F.max(time_col).alias("greatest")
            )
            map_args += [lit(time_col), bounds]
        return (
            self.table.spark.read.schema(self._declared.schema)
            .parquet(self._listing.location)
            .filter(is_among_files(files))
            .groupBy(expr(FILE_IDENTITY_COLUMNS["uri"]).alias("uri"))
            .agg(create_map(*map_args).alias("scanned"))
        )


class ExtractFiles:
    """Schema validation and file pruning for the extract files that a report reads.

    With only a few files, footers are cached in this process. With more, they are stored in a registry
    shared by all jobs with the same ``spark.pesoledger.registerDir`` or checkpoint directory.
    """

    def __init__(
        self, spark: SparkSession, location: str, declared: DeclaredSchema
    ) -> None:
        self._declared, self._in_folders = declared, {}
        self._listing = self._register = None
        fs = HadoopFileSystem(spark, location)
        if fs.is_file(location):
            self._kinds = [footer_of(spark, location) | {"uri": quote(location)}]
            return
        if not fs.exists(location):
            raise FileNotFoundError(f"extract {declared.name} is not at {location}")
        self._listing = listing = FileListing(spark, location)
        self._in_folders = declared.in_folders(listing.folder_columns)
        self._kinds = listing.few_footers()
        if self._kinds is None:
            self._consult_register(listing, fs.absolute(location))

    def check(self, exact_types: bool = False) -> StructType:
        """Return the declared schema with any date keys; raise ``SchemaMismatch`` on an invalid file."""
        return self._declared.check(
            _fields_by_file(self._kinds, self._in_folders), exact_types
        )

    def may_hold(self, time_col: str, period: Period) -> Column:
        """Build a predicate that prunes files whose ``time_col`` range is outside the period."""
        if self._register:
            return self._register.may_hold(time_col, period)
        return ~expr(FILE_IDENTITY_COLUMNS["uri"]).isin(
            self._few_outside(time_col, period)
        )

    def skippable(self, time_col: str, period: Period) -> list[int]:
        """Return identity hashes of files with no ``time_col`` in the period, for a view to skip.

        Limited to the ``MAX_SKIPPED_FILES`` largest. A location that is itself a file is never skipped.
        """
        if self._register:
            skippable_df = self._register.outside(time_col, period)
        elif self._listing and (uris := self._few_outside(time_col, period)):
            skippable_df = self._listing.files.filter(col("uri").isin(uris))
        else:
            return []
        largest_files_df = skippable_df.orderBy(desc("size"), "uri").limit(
            MAX_SKIPPED_FILES
        )
        return (
            largest_files_df.select(xxhash64(*FILE_IDENTITY_COLUMNS))
            .toArrow()[0]
            .to_pylist()
        )

    def _few_outside(self, time_col: str, period: Period) -> list[str]:
        start_micros, end_micros = (
            (bound - datetime(1970, 1, 1)) // timedelta.resolution for bound in period
        )
        return [
            entry["uri"]
            for entry in self._kinds
            if (bounds := entry["ranges"].get(time_col))
            and (
                bounds["least"] is None
                or bounds["least"] >= end_micros
                or bounds["greatest"] < start_micros
            )
        ]

    def _consult_register(self, listing: FileListing, location: str) -> None:
        spark, declared = listing.spark, self._declared
        base_dir = (
            spark.conf.get(REGISTRY_DIR_SETTING, None)
            or f"{get_checkpoint_dir(spark)}/registers"
        )
        fingerprint = hashlib.sha256(
            f"{location} {declared.schema.json()}".encode()
        ).hexdigest()
        registry_dir = f"{base_dir}/{declared.name}-{fingerprint[:16]}"
        with _UPDATE_LOCKS[registry_dir]:
            self._register = FileRegistry(
                StoredTable(spark, registry_dir), listing, declared
            )
            self._kinds = self._register.kinds()
            if self._kinds is None:
                # If a concurrent job commits first, this job continues with its own staged write.
                with suppress(FileExistsError):
                    self._register.table.commit(self._register.draft())
                self._kinds = self._register.kinds()


def _get_representative_entries(entries_df: DataFrame) -> list[dict]:
    representatives_df = entries_df.groupBy("fields", "error").agg(
        F.min("uri").alias("uri")
    )
    return sorted(
        (row.asDict() for row in representatives_df.collect()),
        key=lambda entry: entry["uri"],
    )


def _fields_by_file(
    entries: Iterable[Mapping], partition_fields: Fields
) -> dict[str, Fields]:
    fields = {}
    for entry in entries:
        location = unquote(entry["uri"])
        if entry.get("error"):
            raise SchemaMismatch(f"{location} cannot be read: {entry['error']}")
        fields[location] = json.loads(entry["fields"]) | partition_fields
    return fields
