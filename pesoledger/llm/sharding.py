"""Size-balanced sharding using a fixed number of virtual slots.

Each record hashes to a stable slot, one of thousands. A small versioned map assigns slots to
shards, so balancing only needs the byte size of each slot, and rebalancing reassigns a few whole
slots without moving any other records.

Records are hashed by text, which co-locates duplicates. Duplicate groups that exceed the target
shard size are listed in the map and hashed by ``doc_id`` instead.
"""

import dataclasses
import re
from dataclasses import dataclass, field
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    from_json,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from pesoledger.operators.numbering import add_row_numbers_by_group
from pesoledger.sources.files import HadoopFileSystem

# Size of a record's id, counted in addition to its text.
RECORD_OVERHEAD_BYTES = 8

_MAP_FILE = re.compile(r"slot-map-(\d+)\.json")


def record_size() -> Column:
    return zeroifnull(octet_length("text")).cast("long") + RECORD_OVERHEAD_BYTES


@dataclass(frozen=True)
class SlotMap:
    """Slot-to-shard mapping, plus the text hashes of duplicate groups split across slots."""

    shards: int
    shard_of_slot: list[int]
    split_groups: list[int] = field(default_factory=list)
    version: int = 1

    @classmethod
    def plan(cls, docs: DataFrame, shards: int, slots: int = 4096) -> Self:
        """Build the initial map by assigning slots, largest first, to the least-loaded shard.

        Ties are broken by slot count and then by shard index, so empty slots are distributed
        evenly, even when the whole table is empty.
        """
        _check_counts(shards, slots)
        split_groups, slot_sizes = _measure_slots(docs, shards, slots, [])
        assignments = _place(np.full(slots, -1), slot_sizes, shards)
        return cls(shards, assignments.tolist(), split_groups)

    def rebalanced(
        self, docs: DataFrame, shards: int | None = None, tolerance: float = 0.02
    ) -> Self:
        """Return the next map version, rebalanced for ``docs`` and an optional new shard count.

        Slots move from larger shards to the smallest until shard sizes differ by at most
        ``tolerance`` times their mean, or no move improves the balance.
        """
        shards = self.shards if shards is None else shards
        _check_counts(shards, len(self.shard_of_slot))
        split_groups, slot_sizes = _measure_slots(
            docs, shards, len(self.shard_of_slot), self.split_groups
        )
        retained = np.array(
            [shard if shard < shards else -1 for shard in self.shard_of_slot]
        )
        assignments = _rebalance_slots(
            _place(retained, slot_sizes, shards), slot_sizes, shards, tolerance
        )
        return SlotMap(shards, assignments.tolist(), split_groups, self.version + 1)

    def moves_since(self, previous: Self) -> dict[int, tuple[int, int]]:
        """Return the old and new shard of each slot reassigned since ``previous``."""
        shard_pairs = enumerate(
            zip(previous.shard_of_slot, self.shard_of_slot, strict=True)
        )
        return {slot: (old, new) for slot, (old, new) in shard_pairs if old != new}

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save this version alongside earlier ones. Fails if another job has already saved it."""
        path = f"{folder}/slot-map-{self.version}.json"
        HadoopFileSystem(spark, folder).create_json(path, dataclasses.asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str, version: int | None = None) -> Self:
        """Load a saved map, defaulting to the latest version."""
        fs = HadoopFileSystem(spark, folder)
        if version is None:
            names = fs.names_in(folder) if fs.exists(folder) else []
            versions = [
                int(match[1]) for match in map(_MAP_FILE.fullmatch, names) if match
            ]
            if not versions:
                raise FileNotFoundError(f"no slot map is stored in {folder}")
            version = max(versions)
        return cls(**fs.read_json(f"{folder}/slot-map-{version}.json"))

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add ``virtual_slot`` and ``shard`` columns without a shuffle.

        Null and empty texts are treated as duplicates. Rows with the same id and text, including
        null ids, are always co-located, and a record is never split. Existing columns with either
        name are overwritten.
        """
        slot = _slot(len(self.shard_of_slot), self.split_groups)
        shard_lookup = from_json(lit(str(self.shard_of_slot)), "array<int>")
        slotted_df = docs.withColumn("virtual_slot", slot)
        return slotted_df.withColumn("shard", shard_lookup[col("virtual_slot")])

    def write(self, docs: DataFrame, folder: str) -> DataFrame:
        """Write the rows to a new folder as Parquet partitioned by ``shard``, and read them back.

        Spark splits each shard into files of its advisory partition size, so no single task has to
        write an entire shard.
        """
        sharded_df = self.assign(docs)
        sharded_df.hint("rebalance", "shard").write.parquet(folder, partitionBy="shard")
        return docs.sparkSession.read.schema(sharded_df.schema).parquet(folder)


def with_positions(sharded_df: DataFrame, output_col: str = "position") -> DataFrame:
    """Add consecutive zero-based row numbers per shard, ordered by virtual slot and ``doc_id``."""
    order_cols = [col("virtual_slot"), col("doc_id")]
    packed_df = sharded_df.drop(output_col).select(
        "shard", *order_cols, struct("*").alias("row")
    )
    numbered_df = add_row_numbers_by_group(packed_df, "shard", order_cols, "place")
    return numbered_df.select("row.*", (col("place") - 1).alias(output_col))


def _check_counts(shards: int, slots: int) -> None:
    if not 1 <= shards <= slots:
        raise ValueError(f"cannot make {shards} shards of {slots} slots")


def _text_hash() -> Column:
    return xxhash64(coalesce("text", lit("")))


def _slot(slots: int, split_groups: list[int]) -> Column:
    hash_col = _text_hash()
    if split_groups:
        hash_col = when(hash_col.isin(split_groups), xxhash64("doc_id")).otherwise(
            hash_col
        )
    return pmod(hash_col, lit(slots)).cast("int")


def _measure_slots(
    docs: DataFrame, shards: int, slots: int, split_groups: list[int]
) -> tuple[list[int], np.ndarray]:
    """Return the groups to split (fewer than ``shards`` are new) and each slot's size in bytes."""

    def compute_slot_sizes(groups: list[int]) -> np.ndarray:
        sizes = np.zeros(slots, np.int64)
        for slot, size in (
            docs.groupBy(_slot(slots, groups)).agg(F.sum(record_size())).collect()
        ):
            sizes[slot] = size
        return sizes

    slot_sizes = compute_slot_sizes(split_groups)
    target_shard_size = int(slot_sizes.sum()) / shards
    if not (oversized_slots := np.flatnonzero(slot_sizes > target_shard_size).tolist()):
        return split_groups, slot_sizes
    oversized_groups_df = (
        docs.filter(_slot(slots, split_groups).isin(oversized_slots))
        .groupBy(_text_hash().alias("group"))
        .agg(F.sum(record_size()).alias("bytes"), count("*").alias("copies"))
        .filter((col("bytes") > target_shard_size) & (col("copies") > 1))
    )
    split_groups = sorted(
        {*split_groups, *(row["group"] for row in oversized_groups_df.collect())}
    )
    return split_groups, compute_slot_sizes(split_groups)


def _place(assignments: np.ndarray, slot_sizes: np.ndarray, shards: int) -> np.ndarray:
    """Greedily assign a shard to every unassigned slot (marked -1)."""
    is_assigned = assignments >= 0
    loads = np.bincount(assignments[is_assigned], slot_sizes[is_assigned], shards)
    slot_counts = np.bincount(assignments[is_assigned], minlength=shards)
    for slot in np.argsort(-slot_sizes, kind="stable"):
        if not is_assigned[slot]:
            shard = (
                np.lexsort((slot_counts, loads))[0]
                if slot_sizes[slot]
                else slot_counts.argmin()
            )
            assignments[slot] = shard
            loads[shard] += slot_sizes[slot]
            slot_counts[shard] += 1
    return assignments


def _rebalance_slots(
    assignments: np.ndarray, slot_sizes: np.ndarray, shards: int, tolerance: float
) -> np.ndarray:
    """Repeatedly move the slot that most reduces shard size variance to the smallest shard."""
    while True:
        loads = np.bincount(assignments, slot_sizes, shards)
        gains = slot_sizes * (loads[assignments] - loads.min() - slot_sizes)
        if np.ptp(loads) <= tolerance * loads.mean() or gains.max() <= 0:
            return assignments
        assignments[gains.argmax()] = loads.argmin()
