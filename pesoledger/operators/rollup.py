"""Incremental aggregation and upserts for partitioned tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, format_string, lit, pmod, xxhash64

from pesoledger.operators.skew import estimated_bytes
from pesoledger.sources.tables import Batch, StoredTable

# Target partition size for upsert tables. Partitions grow beyond it once MAX_PARTS is reached.
PART_BYTES = 16 * 2**20
MAX_PARTS = 4096


def month_partition_name(month: str) -> Column:
    """Return the partition name for a month: its first day, or ``undated`` if null."""
    return coalesce(col(month).cast("string"), lit("undated"))


@dataclass(frozen=True)
class Rollup:
    """An aggregate with one row per ``keys``, merged using the functions in ``merges``.

    Measures are kept exact and unrounded, so the result does not depend on how rows were batched.
    The table is partitioned by the ``month`` key, and a batch overwrites only the affected months.
    """

    keys: tuple[str, ...]
    merges: Mapping[str, Callable[[str], Column]]
    month: str

    def merge(self, table: StoredTable, summary_df: DataFrame, batch: Batch) -> None:
        """Merge a batch's aggregates in one commit, skipping batches already applied."""
        if table.has_taken(batch):
            return
        partition_col = month_partition_name(self.month)
        if not table.locations:
            table.replace_parts(summary_df, partition_col, None, batch)
            return
        summary_df.persist()
        try:
            # Safe to collect: one value per calendar month, regardless of batch size.
            months = [
                month
                for (month,) in summary_df.select(partition_col).distinct().collect()
            ]
            table.replace_parts(
                self._combined(table.read(months), summary_df),
                partition_col,
                months,
                batch,
            )
        finally:
            summary_df.unpersist()

    def _combined(self, existing_df: DataFrame, summary_df: DataFrame) -> DataFrame:
        # Summing widens decimal precision; cast back so all partitions share one schema.
        schema = summary_df.schema.toNullable()
        measures = (
            agg_fn(name).cast(schema[name].dataType).alias(name)
            for name, agg_fn in self.merges.items()
        )
        return existing_df.unionByName(summary_df).groupBy(*self.keys).agg(*measures)


@dataclass(frozen=True)
class UpsertTable:
    """A table with one current row per ``key``, where a batch may update any key.

    The table is hash-partitioned by key, and a batch overwrites only the affected partitions. It
    starts with one partition and is repartitioned whenever its partitions exceed ``PART_BYTES``.
    """

    table: StoredTable
    key: str

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch: Batch,
    ) -> None:
        """Merge a batch with one row per key, skipping batches already applied.

        ``merge_fn`` receives the union of existing and incoming rows and returns one row per key.
        """
        self._rewrite(
            updates_df,
            lambda existing_df: merge_fn(existing_df.unionByName(updates_df)),
            batch,
        )

    def upsert(self, updates_df: DataFrame, batch: Batch) -> None:
        """Like ``merge``, but each incoming row replaces any existing row with the same key."""
        self._rewrite(
            updates_df,
            lambda existing_df: existing_df.join(
                updates_df, self.key, "left_anti"
            ).unionByName(updates_df),
            batch,
        )

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys``, reading only the relevant partitions."""
        return self.table.read(self._parts_of(keys)).join(keys, self.key, "left_semi")

    def _rewrite(
        self,
        updates_df: DataFrame,
        update_fn: Callable[[DataFrame], DataFrame],
        batch: Batch,
    ) -> None:
        if self.table.has_taken(batch):
            return
        if not self.table.locations:
            self.table.replace_parts(updates_df, self._part(1), None, batch)
            return
        required_partitions = (
            1 << (estimated_bytes(self.table.read()) // PART_BYTES).bit_length()
        )
        num_partitions = max(min(required_partitions, MAX_PARTS), self._count)
        updates_df.persist()
        try:
            affected_partitions = (
                self._parts_of(updates_df) if num_partitions == self._count else None
            )
            merged_df = update_fn(self.table.read(affected_partitions))
            self.table.replace_parts(
                merged_df, self._part(num_partitions), affected_partitions, batch
            )
        finally:
            updates_df.unpersist()

    @property
    def _count(self) -> int:
        """The current partition count, parsed from a partition name such as ``3of8``."""
        return int(next(iter(self.table.pieces), "0of1").partition("of")[2])

    def _part(self, count: int) -> Column:
        return format_string(f"%dof{count}", pmod(xxhash64(self.key), lit(count)))

    def _parts_of(self, df: DataFrame) -> list[str]:
        return [
            partition
            for (partition,) in df.select(self._part(self._count)).distinct().collect()
        ]
