"""Detect near-duplicate vectors by cosine similarity, using a pivot-permutation index.

Similar vectors rank a set of reference points (pivots) in nearly the same order (Amato and Savino,
2008; Tellez et al., 2013). Each vector is represented by its nearest pivots in order and added to
the posting lists of the first few. Two vectors are candidates if they share two of those pivots and
enough pivots overall. Every candidate is verified in double precision, so there are no false
positives, but links can be missed; use ``measure_recall`` to estimate how often.

Exact duplicates are indexed once. Long posting lists are split by the second pivot that candidates
must share, which does not affect results and keeps the work per vector nearly constant as the table
grows. Lists that are still long are split into tiles across tasks. Each tile emits only a link
count per vector and enough edges to preserve connectivity, never all pairs.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    explode,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from pesoledger.llm.components import UnionFind, with_component_id
from pesoledger.llm.fitting import bounded_sample
from pesoledger.llm.pivots import BLOCK_ELEMENTS, PivotIndex, Pivots, normalize_vectors
from pesoledger.llm.tiles import group_into_tiles
from pesoledger.llm.workers import prepare_workers
from pesoledger.operators.skew import join_parent, shuffle_partitions
from pesoledger.sources.scratch import materialise

# Shorter posting lists are not worth tiling, even if they exceed the average rows per partition.
MIN_TILE_ROWS = 128


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.98, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``, ``label``) with cosine similarity >= ``threshold``.

    Returns one row per input row with ``vec_id``; ``n_links``, the number of other rows directly
    linked to it; ``component_id``, the smallest id in its connected component; and ``kept``, true
    if that id is its own. Only rows with the same label and dimension are compared. A row is never
    linked if its label is null, or if its vector is null, empty, all zeros or contains a null or
    non-finite value. Repeated rows count as ordinary duplicates, and rows with a null id are never
    kept.
    """
    hashed_df = _with_digest(vectors)
    nodes, index = _build_distinct_nodes(hashed_df, threshold, index)
    members = _assign_nodes(hashed_df, nodes)
    edges = materialise(_search(nodes, threshold, index))
    link_counts = (
        edges.select("node", "links")
        .union(nodes.select("node", col("copies") - 1))
        .filter(col("links") > 0)
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )
    components_df = with_component_id(members, edges, "vec_id")
    joined_df = join_parent(
        components_df,
        link_counts,
        "node",
        "left",
        spread_by=["vec_id"],
        keys_like=members,
    )
    return joined_df.select(
        "vec_id",
        zeroifnull("links").alias("n_links"),
        "component_id",
        coalesce(col("vec_id") == col("component_id"), lit(False)).alias("kept"),
    )


def measure_recall(
    vectors: DataFrame,
    threshold: float = 0.98,
    index: PivotIndex = PivotIndex(),
    probes: int = 1000,
) -> float:
    """Estimate the index's recall on links between distinct vectors, or return 1 if there are none.

    The ground truth is a brute-force comparison of at most ``probes`` sampled vectors with all others.
    """
    nodes, index = _build_distinct_nodes(_with_digest(vectors), threshold, index)
    sample = materialise(bounded_sample(nodes, xxhash64("digest"), probes))
    broadcast_sample = vectors.sparkSession.sparkContext.broadcast(sample.toArrow())

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in broadcast_sample.value["group"].unique():
                queries = broadcast_sample.value.filter(pc.field("group") == group)
                rows = pa.table(batch).filter(pc.field("group") == group)
                if len(rows):
                    similarity = (
                        normalize_vectors(queries["embedding"])
                        @ normalize_vectors(rows["embedding"]).T
                    )
                    is_other_node = (
                        queries["node"].to_numpy()[:, None] != rows["node"].to_numpy()
                    )
                    link_count = ((similarity >= threshold) & is_other_node).sum(
                        axis=0
                    ) @ rows["copies"].to_numpy()
                    yield pa.record_batch({"links": [link_count]})

    total_links = zeroifnull(F.sum("links"))
    retrieved_df = _search(nodes, threshold, index).join(sample, "node", "left_semi")
    exact_count = (
        nodes.mapInArrow(count_links, "links long").agg(total_links).first()[0]
    )
    return (
        retrieved_df.agg(total_links).first()[0] / exact_count if exact_count else 1.0
    )


def _with_digest(vectors: DataFrame) -> DataFrame:
    """Add the blocking key ``group`` and a ``digest``, which is null for rows that cannot be linked."""
    embedding = col("embedding")
    is_finite = forall(embedding, lambda value: F.abs(value) < math.inf)
    is_nonzero = exists(embedding, lambda value: value != 0)
    is_valid = col("label").isNotNull() & is_finite & is_nonzero
    group = concat_ws(":", size(embedding), "label")
    digest = concat_ws(":", xxhash64(group, embedding), xxhash64(embedding, group))
    return vectors.select(
        "vec_id",
        "embedding",
        group.alias("group"),
        when(is_valid, digest).alias("digest"),
    )


def _build_distinct_nodes(
    df: DataFrame, threshold: float, index: PivotIndex
) -> tuple[DataFrame, PivotIndex]:
    """Deduplicate valid vectors, giving each a ``node`` id and its nearest ``pivots``.

    Returns the materialised nodes and the index fitted to the vectors.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"{threshold} is not a cosine")
    prepare_workers(df.sparkSession)
    valid_df = df.filter(col("digest").isNotNull())
    broadcast_pivots = df.sparkSession.sparkContext.broadcast(
        Pivots.choose(valid_df, threshold, index)
    )

    def find_nearest_pivots(embeddings: pa.Array) -> pa.Array:
        return broadcast_pivots.value.permutations(embeddings)

    # Node ids are assigned during materialisation, so no two distinct vectors can share one.
    nodes = materialise(
        valid_df.groupBy("digest", "group")
        .agg(first("embedding").alias("embedding"), count("*").alias("copies"))
        .withColumn("pivots", arrow_udf(find_nearest_pivots, "array<int>")("embedding"))
        .withColumn("node", monotonically_increasing_id())
    )
    return nodes, broadcast_pivots.value.index


def _assign_nodes(df: DataFrame, nodes: DataFrame) -> DataFrame:
    """Map each row to its ``node``; rows that cannot be linked get a unique negative node id."""
    keys_df = materialise(
        df.select("vec_id", "digest", monotonically_increasing_id().alias("row"))
    )
    joined_df = join_parent(
        keys_df, nodes.select("digest", "node"), "digest", "left", spread_by=["row"]
    )
    node = coalesce("node", -1 - col("row"))
    return materialise(joined_df.select("vec_id", node.alias("node")))


def _search(nodes: DataFrame, threshold: float, index: PivotIndex) -> DataFrame:
    """Return each linked ``node`` per tile, with its ``links`` count and component root ``other``."""
    link_tile = partial(_link_tile, threshold, index)
    rows_per_partition = (
        nodes.count() * (index.postings - 1) // shuffle_partitions(nodes)
    )
    tile_rows = min(max(rows_per_partition, MIN_TILE_ROWS), index.tile_rows)
    return group_into_tiles(
        _build_postings(nodes, index), "list", ["node"], tile_rows
    ).applyInArrow(lambda tile: link_tile(tile), "node long, links long, other long")


def _build_postings(nodes: DataFrame, index: PivotIndex) -> DataFrame:
    """Build one row per vector and posting ``list``, keyed by ``pivot`` and, if split, ``second``.

    Candidates are compared under their lowest-numbered shared pivots, so a vector's highest pivot
    is only used as a second pivot. A list is split once tiling would replicate its vectors more
    than splitting does.
    """
    posting_pivots = sort_array(F.slice("pivots", 1, index.postings))
    has_second = size(posting_pivots) > 1
    first_pivots = F.slice(
        posting_pivots, 1, size(posting_pivots) - has_second.cast("int")
    )
    postings = nodes.withColumn("pivot", explode(first_pivots))
    postings = postings.withColumn("list", concat_ws(":", "pivot", "group"))
    is_long = col("count") > index.postings * index.tile_rows
    long_lists = materialise(
        postings.filter(has_second).groupBy("list").count().filter(is_long)
    )
    higher_pivots = F.filter(posting_pivots, lambda pivot: pivot > col("pivot"))
    second_pivots = when(col("count").isNotNull(), higher_pivots).otherwise(
        array("pivot")
    )
    split_postings = join_parent(
        postings, long_lists, "list", "left", spread_by=["node"]
    ).withColumn("second", explode(second_pivots))
    list_key = concat_ws(":", "second", "list").alias("list")
    return split_postings.select(
        list_key, "pivot", "second", "pivots", "node", "copies", "embedding"
    )


def _link_tile(threshold: float, index: PivotIndex, tile: pa.Table) -> pa.Table:
    vectors = normalize_vectors(tile["embedding"])
    node_ids = tile["node"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    union_find = UnionFind(len(tile))
    for rows, columns, is_candidate in _iter_candidate_blocks(tile, index):
        is_match = is_candidate & (vectors[rows] @ vectors[columns].T >= threshold)
        link_counts[rows] += np.einsum("ij,j->i", is_match, copy_counts[columns])
        link_counts[columns] += np.einsum("ij,i->j", is_match, copy_counts[rows])
        union_find.link_flagged(rows, columns, is_match)
    is_linked = link_counts > 0
    return pa.table(
        {
            "node": node_ids[is_linked],
            "links": link_counts[is_linked],
            "other": node_ids[union_find.roots[is_linked]],
        }
    )


def _iter_candidate_blocks(
    tile: pa.Table, index: PivotIndex
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the tile's candidate pairs in blocks of (row indices, column indices, boolean mask).

    A pair can appear in several posting lists, but is only verified in the one for its lowest
    shared pivots.
    """
    pivots = pc.list_flatten(tile["pivots"]).to_numpy().reshape(len(tile), -1)
    posting_pivots = pivots[:, : index.postings]
    is_earlier_list = (posting_pivots < tile["second"][0].as_py()) & (
        posting_pivots != tile["pivot"][0].as_py()
    )
    distinct_pivots, pivots = np.unique(pivots, return_inverse=True)
    pieces = tile["piece"].to_numpy()
    low_piece = tile["low_piece"][0]
    high_piece = tile["high_piece"][0]
    left = np.flatnonzero(pieces == low_piece.as_py())
    right = np.flatnonzero(pieces == high_piece.as_py())

    block_size = BLOCK_ELEMENTS // max(len(left), len(distinct_pivots)) + 1
    for start in range(0, len(right), block_size):
        columns = right[start : start + block_size]
        positions = np.arange(len(columns))[:, None]
        has_pivot = np.zeros((len(distinct_pivots), len(columns)), np.uint8)
        has_pivot[pivots[columns], positions] = 1
        has_posting, in_earlier_list = np.zeros_like(has_pivot), np.zeros(
            has_pivot.shape, bool
        )
        has_posting[pivots[columns, : index.postings], positions] = 1
        in_earlier_list[pivots[columns, : index.postings], positions] = is_earlier_list[
            columns
        ]

        n_shared = sum(has_pivot[pivot_ids] for pivot_ids in pivots[left].T)
        is_candidate = n_shared >= min(index.min_shared, pivots.shape[1])
        left_postings = pivots[left, : index.postings].T
        is_candidate &= sum(
            has_posting[pivot_ids] for pivot_ids in left_postings
        ) >= min(2, len(left_postings))
        for pivot_ids in left_postings:
            is_candidate &= ~in_earlier_list[pivot_ids]
        if low_piece == high_piece:
            is_candidate &= left[:, None] < columns
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        yield left[row_mask], columns[column_mask], is_candidate[row_mask][
            :, column_mask
        ]
