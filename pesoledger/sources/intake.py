"""Incremental, exactly-once ingestion of an extract into a stored table.

Files that have arrived since the last run form a numbered ingestion, which is logged in the table's
directory before any data is loaded. A batch is identified by its ingestion and time range, so a
resubmitted batch is detected and rows in new files are loaded regardless of their timestamps. This
requires the extract's set of files to be append-only, which every run verifies.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pesoledger.functions.dates import timestamp_ntz_lit
from pesoledger.sources.date_keys import prune_by_date_keys
from pesoledger.sources.extracts import (
    FILES_SCHEMA,
    catalog_name,
    extract_files,
    read_files,
)
from pesoledger.sources.files import HadoopFileSystem
from pesoledger.sources.schemas import SCHEMAS
from pesoledger.sources.tables import Batch, StoredTable


class Stretch(NamedTuple):
    """The time range ``[start, end)``. A range with no end also includes null timestamps."""

    start: datetime | None = None
    end: datetime | None = None

    def overlaps(self, other: "Stretch") -> bool:
        starts = (time_range.start or datetime.min for time_range in (self, other))
        return max(starts) < min(
            time_range.end or datetime.max for time_range in (self, other)
        )


def stretches(boundaries: Sequence[datetime]) -> list[Stretch]:
    """Return contiguous time ranges split at ``boundaries``; the first and last are unbounded."""
    if list(boundaries) != sorted(boundaries):
        raise ValueError(f"{', '.join(map(str, boundaries))} are not in order")
    return [Stretch(*bounds) for bounds in pairwise([None, *boundaries, None])]


class _IngestionLog:
    """The file manifests of a table's ingestions, written and compared on the executors.

    A manifest is committed once a small numbered log record points to its directory.
    """

    def __init__(self, table: StoredTable) -> None:
        self._spark = table.spark
        self._home = f"{table.folder}/_intakes"
        self._storage = HadoopFileSystem(table.spark, table.folder)
        self._folders = []
        while self._storage.exists(self._next_record):
            self._folders.append(self._storage.read_json(self._next_record)["folder"])

    @property
    def numbers(self) -> range:
        return range(1, len(self._folders) + 1)

    def files(self, numbers: Sequence[int]) -> DataFrame:
        manifest_dirs = [
            f"{self._home}/{self._folders[number - 1]}" for number in numbers
        ]
        return self._spark.read.json(manifest_dirs, FILES_SCHEMA)

    def add(self, files_df: DataFrame) -> None:
        manifest_dir = f"files-{uuid4().hex[:12]}"
        files_df.write.json(f"{self._home}/{manifest_dir}")
        self._storage.create_json(self._next_record, {"folder": manifest_dir})
        self._folders.append(manifest_dir)

    @property
    def _next_record(self) -> str:
        return f"{self._home}/{len(self._folders) + 1:010d}.json"


@dataclass(frozen=True)
class Ingestion:
    """A set of extract files loaded into ``table``, batched by ranges of the ``time`` column."""

    table: StoredTable
    data_dir: str
    extract: str
    time: str
    number: int
    log: _IngestionLog

    def rows(
        self, time_range: Stretch, source_df: DataFrame | None = None
    ) -> DataFrame:
        """Return one batch's rows, reading only this ingestion's files, pruned by date keys.

        Pass the rows of a wider time range as ``source_df`` to filter those instead.
        """
        input_df = self._all_rows if source_df is None else source_df
        df = prune_by_date_keys(input_df, self.time, *time_range)
        time_col = col(self.time)
        if time_range.start:
            df = df.filter(
                time_col.isNull() | (time_col >= timestamp_ntz_lit(time_range.start))
            )
        if time_range.end:
            df = df.filter(time_col < timestamp_ntz_lit(time_range.end))
        return df.select(*SCHEMAS[self.extract].names)

    def batch(self, time_range: Stretch) -> Batch:
        """Return a batch's ID; raise ``ValueError`` if it overlaps a different committed batch."""
        for committed_range in self._taken():
            if committed_range != time_range and committed_range.overlaps(time_range):
                raise ValueError(
                    f"{self._name(time_range)} overlaps {self._name(committed_range)}"
                )
        return Batch(self._name(time_range))

    @property
    def is_loaded(self) -> bool:
        """Whether the committed batches cover the entire timeline without gaps."""
        committed_ranges = self._taken()
        return bool(committed_ranges) and {r.start for r in committed_ranges} == {
            r.end for r in committed_ranges
        }

    @cached_property
    def _all_rows(self) -> DataFrame:
        files_df = self.log.files([self.number])
        return read_files(self.table.spark, self.data_dir, self.extract, files_df)

    def _name(self, time_range: Stretch) -> str:
        start, end = (bound.isoformat() if bound else "" for bound in time_range)
        return f"intake-{self.number}/{start}/{end}"

    def _taken(self) -> list[Stretch]:
        parsed_batch_ids = (
            batch_id.split("/") for batch_id in self.table.version.batches
        )
        return [
            Stretch(
                *(datetime.fromisoformat(bound) if bound else None for bound in bounds)
            )
            for ingestion_id, *bounds in parsed_batch_ids
            if ingestion_id == f"intake-{self.number}"
        ]


def iter_pending_ingestions(
    table: StoredTable, data_dir: str, extract: str, time_col: str
) -> Iterator[Ingestion]:
    """Yield any ingestions left incomplete by an interrupted run, then one for any new files."""
    current_files_df = extract_files(table.spark, data_dir, extract)
    log = _IngestionLog(table)
    if log.numbers:
        logged_files_df = log.files(log.numbers)
        changed_files_df = logged_files_df.join(
            current_files_df, FILES_SCHEMA.names, "left_anti"
        )
        if changed_uri := changed_files_df.agg(F.min("uri")).first()[0]:
            raise ValueError(
                f"{changed_uri} was taken into {table.folder}, and has changed or gone"
            )
        if catalog_name(data_dir, extract) and current_files_df.isEmpty():
            raise ValueError(
                f"{extract} has no files by which to tell new rows from those taken"
            )
        if not (
            new_files_df := current_files_df.join(logged_files_df, "uri", "left_anti")
        ).isEmpty():
            log.add(new_files_df)
    elif table.version.batches:
        raise ValueError(f"{table.folder} holds batches whose files were not recorded")
    else:
        log.add(current_files_df)
    for number in log.numbers:
        if not (
            ingestion := Ingestion(table, data_dir, extract, time_col, number, log)
        ).is_loaded:
            yield ingestion
