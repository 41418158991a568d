"""Parquet tables with atomic overwrite, append and update.

Overwriting a Parquet directory in place deletes its contents first, so the write cannot read the
rows it replaces. Instead, every write goes to a new directory and takes effect when a small commit
record listing the table's directories appears under ``_commits``. A write that fails before then
is invisible to readers. The record also tracks committed batches, which makes retries idempotent.

A table supports one writer at a time. Superseded files remain until ``remove_superseded`` or a
retention job deletes them; see ``unused_folders``.
"""

import dataclasses
import logging
import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import accumulate
from typing import NamedTuple, Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from pesoledger.plans.overlapping import run_concurrently
from pesoledger.sources.files import HadoopFileSystem
from pesoledger.sources.schemas import SchemaMismatch

# A partition is due for compaction once appends spread it over more directories than this.
MAX_PIECES = 16

# Parquet bytes sorted per compaction task. The rows take about ten times as much space in memory.
SORT_BYTES = 16 * 2**20

# Each sorted run needs its own scan when concatenated. Above this limit, sorting is cheaper.
MAX_RUNS_PER_FILE = 256

_PARTITION_COLUMN = "part"
_DATA_FOLDER = re.compile(r"v\d+-[0-9a-f]{12}")

_log = logging.getLogger(__name__)


class Batch(NamedTuple):
    """Idempotency key for a write. Multi-batch sources, such as streams, increment ``sequence``."""

    source: str
    sequence: int = 0


@dataclass(frozen=True)
class Version:
    """A single commit record.

    ``layout`` is the partition or bucket clause used to register the files in a catalog, and
    ``origin`` identifies the source they were copied from. ``numbered`` maps each directory whose
    rows were numbered on write to the column that holds the row numbers.
    """

    number: int = 0
    schema: dict | None = None
    parts: dict[str, str] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    last_row_number: int = 0
    layout: str = ""
    origin: str = ""
    numbered: dict[str, str] = field(default_factory=dict)

    def includes(self, batch: Batch) -> bool:
        return self.batches.get(batch.source, -1) >= batch.sequence


@dataclass(frozen=True)
class StagedWrite:
    """A written but uncommitted directory, and the version that would make it visible."""

    path: str
    version: Version


class StoredTable:
    """The table in ``folder``, as of when it was opened or last committed through this instance."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        after_commit: Callable[[Self], None] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._files = HadoopFileSystem(spark, folder)
        self._after_commit = after_commit
        self._written: set[str] = set()
        self.version = self._load(self._latest_number())

    @property
    def exists(self) -> bool:
        return self.version.number > 0

    @property
    def schema(self) -> StructType:
        if not self.exists:
            raise FileNotFoundError(f"no table has been committed at {self.folder}")
        return StructType.fromJson(self.version.schema)

    @property
    def locations(self) -> list[str]:
        """The data directories of the current version."""
        return [f"{self.folder}/{path}" for path in self.version.parts.values()]

    @property
    def is_one_folder(self) -> bool:
        return len(self.version.parts) == 1 and all(
            map(_DATA_FOLDER.fullmatch, self.version.parts)
        )

    @property
    def pieces(self) -> Counter[str]:
        """The number of directories per partition."""
        return Counter(map(_parse_partition_name, self.version.parts))

    def has_taken(self, batch: Batch | None) -> bool:
        """Return whether the batch has already been committed."""
        return batch is not None and self.version.includes(batch)

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the committed rows, optionally limited to the given partitions."""
        entries = self.version.parts.items()
        paths = [
            path
            for key, path in entries
            if parts is None or _parse_partition_name(key) in parts
        ]
        return self._scan(self.schema, paths)

    def create(self, schema: StructType) -> Self:
        """Create an empty table if it does not exist."""
        if not self.exists:
            self._publish(self._next(schema=schema.jsonValue()))
        return self

    def replace(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the table's data and schema with those of ``df``."""
        if not self.has_taken(batch):
            self.commit(self.draft_replace(df), batch)

    def append(
        self, df: DataFrame, batch: Batch | None = None, number_into: str | None = None
    ) -> None:
        """Append rows, matching columns by name; see ``draft_insert``."""
        if not self.has_taken(batch):
            self.commit(self.draft_insert(df, number_into=number_into), batch)

    def replace_parts(
        self,
        df: DataFrame,
        partition_expr: Column,
        replacing: Collection[str] | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Overwrite the partitions in ``replacing`` with ``df``; see ``draft_parts``."""
        if not self.has_taken(batch):
            self.commit(self.draft_parts(df, partition_expr, replacing), batch)

    def compact(self, target_file_bytes: int, order: str) -> None:
        """Compact appended directories of small files into files of about ``target_file_bytes``.

        Each new file holds one sorted range of ``order``. The rows, committed batches and row
        numbers are unchanged.
        """
        candidates = {}
        for path in filter(_DATA_FOLDER.fullmatch, self.version.parts):
            sizes = self._files.data_sizes(f"{self.folder}/{path}")
            if sum(sizes) < len(sizes) * target_file_bytes / 2:
                candidates[path] = sizes
        total_bytes = sum(map(sum, candidates.values()))
        num_files = math.ceil(total_bytes / target_file_bytes)
        if num_files < sum(map(len, candidates.values())):
            paths = self._write_sorted(list(candidates), order, total_bytes, num_files)
            retained = {
                name: location
                for name, location in self.version.parts.items()
                if name not in candidates
            }
            self._publish(self._next(parts=retained | {path: path for path in paths}))

    def draft_parts(
        self,
        df: DataFrame,
        partition_expr: Column,
        replacing: Collection[str] | None = None,
        order: Sequence[str] = (),
    ) -> StagedWrite:
        """Stage ``df``, split by ``partition_expr``, to overwrite the partitions in ``replacing``.

        Other partitions keep their files. If ``replacing`` is empty, rows are appended to their
        partitions; if it is None, all existing partitions are replaced. Partition values become
        directory names and must not need escaping, e.g. ``2024-04``.
        """
        if replacing is not None and any(
            map(_DATA_FOLDER.fullmatch, self.version.parts)
        ):
            raise ValueError(f"{self.folder} holds rows that are not stored by part")
        # Rebalancing co-locates each partition's rows but splits large partitions across tasks.
        rebalanced_df = df.withColumn(_PARTITION_COLUMN, partition_expr).hint(
            "rebalance", _PARTITION_COLUMN
        )
        path = self._write(
            rebalanced_df.sortWithinPartitions(_PARTITION_COLUMN, *order),
            _PARTITION_COLUMN,
        )
        written = {
            f"{name.removeprefix(f'{_PARTITION_COLUMN}=')}@{self.version.number + 1}": f"{path}/{name}"
            for name in self._files.names_in(f"{self.folder}/{path}")
            if name.startswith(f"{_PARTITION_COLUMN}=")
        }
        replaced = set(self.pieces if replacing is None else replacing)
        if replacing and (
            unexpected := sorted(set(map(_parse_partition_name, written)) - replaced)
        ):
            raise ValueError(
                f"rows belong to parts that are not being replaced: {unexpected}"
            )
        retained = {
            name: location
            for name, location in self.version.parts.items()
            if _parse_partition_name(name) not in replaced
        }
        return StagedWrite(
            path, self._next(schema=df.schema.jsonValue(), parts=retained | written)
        )

    def draft_replace(self, df: DataFrame) -> StagedWrite:
        """Stage a full overwrite of the table without committing it."""
        return self.draft_from(df.write.parquet, df.schema)

    def draft_from(
        self,
        write_fn: Callable[[str], None],
        schema: StructType,
        layout: str = "",
        origin: str = "",
    ) -> StagedWrite:
        """Like ``draft_replace``, but call ``write_fn`` to populate the new directory."""
        path = self._new_path()
        write_fn(f"{self.folder}/{path}")
        metadata = {"schema": schema.jsonValue(), "layout": layout, "origin": origin}
        return StagedWrite(path, self._next(parts={path: path}, **metadata))

    def draft_insert(
        self, df: DataFrame, *, truncate: bool = False, number_into: str | None = None
    ) -> StagedWrite:
        """Stage an insert using the table's existing schema, without committing it.

        Columns are matched by name: missing columns are filled with null, and unknown columns
        raise an error. With ``truncate``, existing rows are removed on commit.

        The ``number_into`` column receives unique positive IDs greater than any previously
        committed. Each task assigns IDs from its own range and reuses that range on retry, so no
        shuffle is needed, but the IDs have gaps.
        """
        last_id = self.version.last_row_number
        observation = Observation()
        if number_into:
            df = df.withColumn(
                number_into, monotonically_increasing_id() + (last_id + 1)
            )
            df = df.observe(observation, F.max(number_into).alias("last"))
        if unknown_columns := [
            name for name in df.columns if name not in self.schema.names
        ]:
            raise SchemaMismatch(
                f"{self.folder} has no column {', '.join(unknown_columns)}"
            )
        path = self._write(df.to(self.schema.toNullable()))
        id_columns = self.version.numbered
        if number_into:
            last_id = observation.get["last"] or last_id
            id_columns = id_columns | {path: number_into}
        parts = ({} if truncate else self.version.parts) | {path: path}
        return StagedWrite(
            path, self._next(parts=parts, last_row_number=last_id, numbered=id_columns)
        )

    def read_draft(self, staged: StagedWrite) -> DataFrame:
        """Read the rows of a staged write."""
        return self._scan(StructType.fromJson(staged.version.schema), [staged.path])

    def commit(self, staged: StagedWrite, batch: Batch | None = None) -> None:
        """Commit a staged write; fails if the table has changed since it was staged."""
        self._publish(staged.version, batch)

    def unused_folders(self) -> list[str]:
        """List directories of superseded versions and uncommitted writes, for a retention job.

        They are safe to delete while no job or query is running on the table.
        """
        used = {path.partition("/")[0] for path in self.version.parts.values()}
        names = (
            self._files.names_in(self.folder) if self._files.exists(self.folder) else []
        )
        unused = set(filter(_DATA_FOLDER.fullmatch, names)) - used
        return [f"{self.folder}/{name}" for name in sorted(unused)]

    def remove_superseded(self) -> None:
        """Delete the unused directories that were written through this instance.

        Call this only when no staged write is pending and no reader needs an earlier version.
        """
        for folder in self._written.intersection(self.unused_folders()):
            self._files.remove(folder)

    def _new_path(self) -> str:
        path = f"v{self.version.number + 1}-{uuid4().hex[:12]}"
        self._written.add(f"{self.folder}/{path}")
        return path

    def _write(self, df: DataFrame, partition_by: str | None = None) -> str:
        path = self._new_path()
        df.write.parquet(f"{self.folder}/{path}", partitionBy=partition_by)
        return path

    def _write_sorted(
        self, folders: list[str], order: str, size: int, files: int
    ) -> list[str]:
        """Rewrite ``size`` bytes of input as ``files`` sorted files and return the new directories.

        A large file has too many rows for one task to sort, so the rows are sorted into short
        runs, and consecutive runs are concatenated into each output file. Files whose ``order``
        column holds row numbers assigned on write are already sorted runs.
        """
        if all(self.version.numbered.get(folder) == order for folder in folders):
            run_sizes = self._runs(folders)
            if (
                len(run_sizes) <= files * MAX_RUNS_PER_FILE
                and max(run_sizes.values()) <= size / files
            ):
                return self._concatenate(run_sizes, files)
        num_tasks = files * math.ceil(size / files / SORT_BYTES)
        df = self._scan(self.schema, folders)
        path = self._write(
            df.repartitionByRange(num_tasks, order).sortWithinPartitions(order)
        )
        if len(run_sizes := self._runs([path])) <= files:
            return [path]
        output_paths = self._concatenate(run_sizes, files)
        self._files.remove(f"{self.folder}/{path}")
        return output_paths

    def _runs(self, folders: list[str]) -> dict[str, int]:
        """Return each file's size, ordered by directory and then by the task that wrote it."""
        run_sizes = {}
        for folder in folders:
            sizes = self._files.data_files(f"{self.folder}/{folder}")
            # File names start with the task number, which may exceed its zero-padded width.
            for name in sorted(sizes, key=lambda name: (len(name), name)):
                run_sizes[f"{folder}/{name}"] = sizes[name]
        return run_sizes

    def _concatenate(self, run_sizes: dict[str, int], files: int) -> list[str]:
        """Concatenate consecutive runs into ``files`` similar-sized files; return their directories."""
        total_bytes = sum(run_sizes.values())
        runs_by_file = defaultdict(list)
        for (run, size), end_offset in zip(
            run_sizes.items(), accumulate(run_sizes.values())
        ):
            runs_by_file[int((end_offset - size / 2) * files / total_bytes)].append(run)

        def write_output_file(number: int) -> str:
            # A single scan would read the runs by size and lose their order.
            scans = (self._scan(self.schema, [run]) for run in runs_by_file[number])
            return self._write(reduce(DataFrame.union, scans).coalesce(1))

        parallelism = self.spark.sparkContext.defaultParallelism
        return list(
            run_concurrently(
                self.spark, write_output_file, runs_by_file, parallelism
            ).values()
        )

    def _scan(self, schema: StructType, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema).filter(lit(False))
        df = self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{path}" for path in paths)
        )
        return df if _PARTITION_COLUMN in schema.names else df.drop(_PARTITION_COLUMN)

    def _next(self, **changes: object) -> Version:
        changes = {
            "number": self.version.number + 1,
            "layout": "",
            "origin": "",
        } | changes
        version = dataclasses.replace(self.version, **changes)
        id_columns = {
            path: name
            for path, name in version.numbered.items()
            if path in version.parts
        }
        return dataclasses.replace(version, numbered=id_columns)

    def _publish(self, version: Version, batch: Batch | None = None) -> None:
        if batch:
            committed_batches = version.batches | {batch.source: batch.sequence}
            version = dataclasses.replace(version, batches=committed_batches)
        self._files.create_json(
            self._record_location(version.number), dataclasses.asdict(version)
        )
        self.version = version
        _log.info(
            "committed version %d of %s, batch %s", version.number, self.folder, batch
        )
        if self._after_commit:
            self._after_commit(self)

    def _record_location(self, number: int) -> str:
        return f"{self.folder}/_commits/{number:010d}.json"

    def _load(self, number: int) -> Version:
        if number == 0:
            return Version()
        return Version(**self._files.read_json(self._record_location(number)))

    def _latest_number(self) -> int:
        """Find the latest version by exponential search; gapless numbering avoids a listing."""

        def is_missing(number: int) -> bool:
            return not self._files.exists(self._record_location(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


def _parse_partition_name(piece: str) -> str:
    """Extract the partition name from a ``<partition>@<version that wrote it>`` key."""
    return piece.partition("@")[0]
