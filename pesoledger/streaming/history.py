"""Unbounded streaming state, partitioned so each batch reads only the key ranges it needs."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, pmod

from pesoledger.sources.tables import MAX_PIECES, Batch, StagedWrite, StoredTable

# Partition IDs wrap at this value, so sparse keys cannot create unlimited directories.
MAX_BLOCKS = 2**16

# Beyond this many key ranges, the filter costs more than it saves.
MAX_RANGES = 64


@dataclass(frozen=True)
class HistoryStore:
    """Rows partitioned into blocks of ``block_size`` consecutive values of an integer ``key``.

    Keys increase roughly in arrival order, so a batch touches few partitions, and an outlier key
    adds only one more.
    """

    table: StoredTable
    key: str
    block_size: int

    def draft(self, df: DataFrame) -> StagedWrite:
        """Stage an append of the batch's rows to their partitions, without committing it."""
        return self.table.draft_parts(df, self._block(), replacing=(), order=[self.key])

    def commit(self, staged: StagedWrite, batch: Batch) -> None:
        """Commit the batch, then compact any partition spread over too many directories."""
        self.table.commit(staged, batch)
        if fragmented := [
            name
            for name, num_dirs in self.table.pieces.items()
            if num_dirs > MAX_PIECES
        ]:
            df = self.table.read(fragmented)
            self.table.commit(
                self.table.draft_parts(df, self._block(), fragmented, [self.key])
            )
            self.table.remove_superseded()

    def related(self, batch_df: DataFrame, on: Sequence[str] = ()) -> DataFrame:
        """Return stored rows that match ``batch_df`` on the key and ``on`` columns (null-safe)."""
        join_keys = [self.key, *on]
        keys_df = batch_df.select(*(col(name).alias(f"_{name}") for name in join_keys))
        join_condition = reduce(
            and_, (col(name).eqNullSafe(col(f"_{name}")) for name in join_keys)
        )
        return self._near(batch_df).join(keys_df, join_condition, "left_semi")

    def _near(self, batch_df: DataFrame) -> DataFrame:
        """Read the batch's partitions; they are sorted, so key range filters skip most of the data."""
        key = col(self.key)
        key_ranges = (
            batch_df.groupBy(self._block()).agg(F.min(key), F.max(key)).collect()
        )
        pruned_df = self.table.read({partition for partition, _, _ in key_ranges})
        if len(key_ranges) > MAX_RANGES:
            return pruned_df
        range_filters = (
            key.isNull() if min_key is None else key.between(min_key, max_key)
            for _, min_key, max_key in key_ranges
        )
        return pruned_df.filter(reduce(or_, range_filters, lit(False)))

    def _block(self) -> Column:
        partition_id = pmod(floor(col(self.key) / self.block_size), lit(MAX_BLOCKS))
        return coalesce(partition_id.cast("string"), lit("unkeyed"))
