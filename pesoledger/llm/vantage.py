"""Exact Hamming-distance search over 64-bit fingerprints using vantage-point trees.

Each tree node partitions fingerprints by their distance from a vantage point. By the triangle
inequality, two fingerprints within ``reach`` of each other differ by at most ``reach`` in that
distance. Replicating the inner fingerprints within ``reach`` of the boundary to the outer branch
therefore keeps every close pair together in a branch, so no cross-branch comparison is needed.

Over all 64 bits, distances concentrate around the median and replication would be high. However, a
pair within ``radius`` is within half that radius on at least one 32-bit half, so one tree is built
per half. The top of each tree is fitted on a sample and assigns fingerprints to shards. Each task
builds the subtree for its shard and compares full fingerprints in the leaves. The sample affects
only load balancing, not correctness.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, least, xxhash64

from pesoledger.llm.components import UnionFind
from pesoledger.llm.fitting import bounded_sample
from pesoledger.llm.tiles import group_into_tiles
from pesoledger.llm.workers import prepare_workers
from pesoledger.operators.skew import shuffle_partitions
from pesoledger.sources.scratch import materialise

HALF_MASKS = (0x00000000FFFFFFFF, 0xFFFFFFFF00000000)

LEAF_POINTS = 192
VANTAGE_TRIALS = 4
MIN_SHARD_POINTS = 2**12
MAX_SHARD_POINTS = 2**21
SAMPLE_PER_SHARD = 64
MAX_SAMPLE = 2**20

# Approximate number of distances or pairs that a task holds in memory at once.
_BLOCK_ELEMENTS = 2**20


class Split(NamedTuple):
    vantage: np.uint64
    boundary: int


class Branch(NamedTuple):
    """An internal node of a top-level tree, whose leaves are shard IDs."""

    split: Split
    inner: "Branch | int"
    outer: "Branch | int"


@dataclass(frozen=True)
class HammingSpace:
    """Hamming space over the bits in ``mask``. Splits keep pairs within ``reach`` together."""

    mask: int
    reach: int

    def distances(self, points: np.ndarray, vantage: np.uint64) -> np.ndarray:
        return np.bitwise_count((points ^ vantage) & np.uint64(self.mask))

    def sides(self, points: np.ndarray, split: Split) -> tuple[np.ndarray, np.ndarray]:
        """Return the points of the inner and outer branches, which may overlap."""
        distances = self.distances(points, split.vantage)
        return (
            points[distances <= split.boundary],
            points[distances + self.reach > split.boundary],
        )

    def choose_split(self, points: np.ndarray) -> Split | None:
        """Return a split that reduces pairwise comparisons, or None (e.g. for a tight cluster)."""
        for vantage in points[:: len(points) // VANTAGE_TRIALS + 1]:
            inner_frac = np.cumsum(np.bincount(self.distances(points, vantage))) / len(
                points
            )
            outer_frac = (
                1
                - np.concatenate([np.zeros(self.reach), inner_frac])[: len(inner_frac)]
            )
            split_costs = inner_frac**2 + outer_frac**2
            if split_costs.min() < 0.95:
                return Split(vantage, int(split_costs.argmin()))
        return None

    def fit(
        self, points: np.ndarray, leaf_size: float, shard_ids: Iterator[int]
    ) -> Branch | int:
        """Build a tree over a sample, labelling each leaf with the next ID from ``shard_ids``."""
        if len(points) <= leaf_size or not (split := self.choose_split(points)):
            return next(shard_ids)
        sides = self.sides(points, split)
        return Branch(split, *(self.fit(side, leaf_size, shard_ids) for side in sides))

    def route(
        self, points: np.ndarray, tree: Branch | int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each shard ID with the points routed to it."""
        if not isinstance(tree, Branch):
            yield tree, points
        elif len(points):
            inner, outer = self.sides(points, tree.split)
            yield from self.route(inner, tree.inner)
            yield from self.route(outer, tree.outer)

    def leaves(self, points: np.ndarray) -> Iterator[np.ndarray]:
        """Split the points repeatedly and yield the points in each leaf."""
        stack = [points]
        while stack:
            points = stack.pop()
            if len(points) > LEAF_POINTS and (split := self.choose_split(points)):
                stack.extend(self.sides(points, split))
            else:
                yield points


def find_close_pairs(nodes_df: DataFrame, radius: int) -> DataFrame:
    """Return all distinct pairs of ``node`` values within ``radius`` bits, as ``node < other``."""
    pairs_df = _search(nodes_df, radius, spanning=False)
    return pairs_df.select(
        least("node", "other").alias("node"), greatest("node", "other").alias("other")
    ).distinct()


def find_spanning_links(nodes_df: DataFrame, radius: int) -> DataFrame:
    """Return edges spanning the ``find_close_pairs`` components, at most one per node per shard."""
    return _search(nodes_df, radius, spanning=True)


def _search(nodes_df: DataFrame, radius: int, spanning: bool) -> DataFrame:
    if not 0 <= radius <= 64:
        raise ValueError(f"the radius must be 0 to 64 bits, not {radius}")
    spark = nodes_df.sparkSession
    prepare_workers(spark)
    spaces = [HammingSpace(mask, radius // len(HALF_MASKS)) for mask in HALF_MASKS]
    points_df = materialise(nodes_df.select("node").distinct())
    broadcast_trees = spark.sparkContext.broadcast(_fit_top_trees(points_df, spaces))

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for space, tree in zip(spaces, broadcast_trees.value):
                shard_ids, shard_points = zip(
                    *space.route(_to_uint64(batch["node"]), tree)
                )
                columns = {
                    "shard": np.repeat(shard_ids, list(map(len, shard_points))),
                    "node": np.concatenate(shard_points).view(np.int64),
                }
                yield pa.record_batch(columns)

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pa.Table.from_batches(batches)
        space = spaces[shard["shard"][0].as_py() % len(spaces)]
        points = np.sort(_to_uint64(shard["node"]))
        blocks = _pairs_in_leaves(space.leaves(points), radius)
        for block in [_spanning_forest(points, blocks)] if spanning else blocks:
            yield pa.record_batch(list(block.view(np.int64)), ["node", "other"])

    sharded_df = points_df.mapInArrow(assign_shards, "shard long, node long")
    shard_groups = group_into_tiles(sharded_df, "shard", ["node"], 2 * MAX_SHARD_POINTS)
    return shard_groups.applyInArrow(search_shard, "node long, other long")


def _fit_top_trees(df: DataFrame, spaces: list[HammingSpace]) -> list[Branch | int]:
    """Fit a top-level tree per space. ``shard_id % len(spaces)`` identifies a shard's space."""
    total = df.count()
    shard_size = min(
        max(total // shuffle_partitions(df), MIN_SHARD_POINTS), MAX_SHARD_POINTS
    )
    if total <= shard_size:
        return list(range(len(spaces)))
    limit = min(SAMPLE_PER_SHARD * total // shard_size, MAX_SAMPLE)
    sample = _to_uint64(
        bounded_sample(df, xxhash64("node"), limit, total).toArrow()["node"]
    )
    leaf_size = max(len(sample) * shard_size / total, SAMPLE_PER_SHARD / 4)
    return [
        space.fit(sample, leaf_size, count(space_index, len(spaces)))
        for space_index, space in enumerate(spaces)
    ]


def _pairs_in_leaves(leaves: Iterator[np.ndarray], radius: int) -> Iterator[np.ndarray]:
    """Yield the close pairs within each leaf as bounded-size arrays with one pair per column."""
    buffer, size = [np.empty((2, 0), np.uint64)], 0
    for leaf in leaves:
        step = _BLOCK_ELEMENTS // (len(leaf) + 1) + 1
        for start in range(0, len(leaf), step):
            remaining = leaf[start:]
            matches = np.flatnonzero(
                np.bitwise_count(remaining[:step, None] ^ remaining) <= radius
            )
            pair_indices = np.array(np.divmod(matches, len(remaining)))
            buffer.append(remaining[pair_indices[:, pair_indices[0] < pair_indices[1]]])
            if (size := size + buffer[-1].shape[1] + 1) > _BLOCK_ELEMENTS:
                yield np.hstack(buffer)
                buffer, size = buffer[:1], 0
    yield np.hstack(buffer)


def _spanning_forest(points: np.ndarray, blocks: Iterator[np.ndarray]) -> np.ndarray:
    forest = UnionFind(len(points))
    for block in blocks:
        forest.link(*np.searchsorted(points, block))
    non_root_mask = forest.roots != np.arange(len(points))
    return np.stack([points[non_root_mask], points[forest.roots[non_root_mask]]])


def _to_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)
