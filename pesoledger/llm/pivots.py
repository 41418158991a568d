"""Pivot selection and vector encoding for a pivot-permutation index."""

import math
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, desc, size, xxhash64

from pesoledger.llm.fitting import bounded_sample

# Number of similarity values a task holds in memory at a time.
BLOCK_ELEMENTS = 2**21

# Minimum pivot spacings to try, as multiples of the maximum distance between matching vectors. The
# first that retains nearly as many pivots as the last is used. Closer pivots would split a large
# cluster of near-duplicates, so that its members would no longer share any pivots.
PIVOT_SPACINGS = (3, 2, 1.5)

# Scale factors for widening the index, and the number of sampled vectors used to evaluate each.
WIDENING_FACTORS = (1, 1.4, 2, 3, 4)
TRIAL_VECTORS = 500


@dataclass(frozen=True)
class PivotIndex:
    """Settings for the pivot-permutation index.

    A vector is represented by its ``prefix`` nearest pivots and added to the posting lists of the
    first ``postings``. A candidate pair must share two posting lists (one if there is only one) and
    at least ``min_shared`` pivots overall. For n vectors, about 2 * sqrt(n) pivots are sampled,
    capped at ``max_pivot_bytes``. A posting list is split into tiles if it exceeds ``tile_rows``
    vectors or one shuffle partition's share of all postings.

    If unrelated vectors are not much farther apart than matching ones, the first three settings are
    scaled up together until recall on trial pairs at the threshold reaches ``trial_recall``.
    """

    prefix: int = 12
    postings: int = 5
    min_shared: int = 5
    max_pivot_bytes: int = 64 * 2**20
    tile_rows: int = 4096
    trial_recall: float = 0.98

    def __post_init__(self) -> None:
        if not (1 <= self.postings <= self.prefix and self.min_shared <= self.prefix):
            raise ValueError(f"cannot index with {self}")

    def widened(self, factor: float) -> Self:
        fields = ("prefix", "postings", "min_shared")
        return replace(
            self, **{name: round(getattr(self, name) * factor) for name in fields}
        )

    def are_candidates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether corresponding rows of two nearest-pivot matrices are candidate pairs."""
        matches = left[:, :, None] == right[:, None, :]
        shared_postings = matches[:, : self.postings, : self.postings].sum(axis=(1, 2))
        meets_min_shared = matches.sum(axis=(1, 2)) >= min(
            self.min_shared, left.shape[1]
        )
        return meets_min_shared & (
            shared_postings >= min(2, self.postings, left.shape[1])
        )


@dataclass(frozen=True)
class Pivots:
    """Unit-length pivot vectors and the index settings tuned for them.

    ``handicaps`` are per-pivot penalties subtracted from the cosine similarity.
    """

    vectors: np.ndarray
    handicaps: np.ndarray
    index: PivotIndex

    @classmethod
    def choose(cls, df: DataFrame, threshold: float, index: PivotIndex) -> Self:
        """Sample pivots of the ``embedding`` size that has the most distinct ``digest`` values."""
        dim_col = size("embedding")
        counts = (
            df.groupBy(dim_col)
            .agg(approx_count_distinct("digest"))
            .toDF("width", "total")
        )
        dim, total = counts.orderBy(desc("total"), "width").first() or (0, 0)
        if not total:
            return cls(np.zeros((0, 0)), np.zeros(0), index)
        num_pivots = max(2 * math.isqrt(total), 4 * index.prefix)
        max_vectors = max(index.max_pivot_bytes // (8 * dim), index.prefix)
        eligible_df = df.filter(dim_col == dim).select("digest", "embedding")
        limit = min(num_pivots + TRIAL_VECTORS, max_vectors)
        sample_df = bounded_sample(eligible_df, xxhash64("digest"), limit, total)
        sample = normalize_vectors(sample_df.toArrow()["embedding"])
        return cls.fitted(
            sample[:num_pivots], sample[-TRIAL_VECTORS:], threshold, index
        )

    @classmethod
    def fitted(
        cls,
        sample: np.ndarray,
        trial_vectors: np.ndarray,
        threshold: float,
        index: PivotIndex,
    ) -> Self:
        def select_pivots(spacing: float) -> np.ndarray:
            # For unit vectors, cosine distance is half the squared Euclidean distance.
            return _drop_close_vectors(sample, 1 - spacing**2 * (1 - threshold))

        widely_spaced = select_pivots(PIVOT_SPACINGS[0])
        min_pivots = 0.8 * len(sample)
        if len(widely_spaced) < min_pivots:
            min_pivots = 0.8 * len(select_pivots(PIVOT_SPACINGS[-1]))
        if len(widely_spaced) >= min_pivots:
            return cls(widely_spaced, np.zeros(len(widely_spaced)), index)

        vectors = next(
            selected
            for selected in map(select_pivots, PIVOT_SPACINGS[1:])
            if len(selected) >= min_pivots
        )
        penalties = _mean_neighbour_cosines(vectors)
        pairs = (trial_vectors, _perturb_to_cosine(trial_vectors, vectors, threshold))
        for factor in WIDENING_FACTORS:
            pivots = cls(vectors, penalties, index.widened(factor))
            is_candidate = pivots.index.are_candidates(*map(pivots.nearest, pairs))
            if is_candidate.mean() >= index.trial_recall:
                break
        return pivots

    def permutations(self, embeddings: pa.Array) -> pa.Array:
        """Return the indices of each vector's nearest pivots, nearest first."""
        prefix = min(self.index.prefix, len(self.vectors))
        nearest = np.empty((len(embeddings), prefix), np.int32)
        dims = pc.list_value_length(embeddings).to_numpy()
        batch_size = BLOCK_ELEMENTS // max(self.vectors.shape) + 1
        for dim in np.unique(dims).tolist():
            indices = np.flatnonzero(dims == dim)
            for rows in np.split(indices, range(0, len(indices), batch_size))[1:]:
                nearest[rows] = self.nearest(normalize_vectors(embeddings.take(rows)))
        return pa.ListArray.from_arrays(
            np.arange(0, nearest.size + 1, prefix), nearest.ravel()
        )

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Compute ``permutations`` for unit vectors, truncating or tiling the pivots to match."""
        num_pivots, dim = self.vectors.shape
        padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % dim)))
        projected = padded.reshape(len(vectors), -1, dim).sum(axis=1)
        distances = self.handicaps - projected @ self.vectors.T
        prefix = min(self.index.prefix, num_pivots)
        top_k = np.argpartition(distances, prefix - 1, axis=1)[:, :prefix]
        order = np.argsort(np.take_along_axis(distances, top_k, axis=1), axis=1)
        return np.take_along_axis(top_k, order, axis=1)


def normalize_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize vectors of equal dimension in double precision."""
    vectors = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _drop_close_vectors(vectors: np.ndarray, max_cosine: float) -> np.ndarray:
    """Select unit vectors in order, dropping any above ``max_cosine`` with one already selected."""
    selected, count = np.empty_like(vectors), 0
    for block in _split_into_blocks(vectors):
        block_start = count
        for vector in block[
            np.all(block @ selected[:block_start].T <= max_cosine, axis=1)
        ]:
            if np.all(selected[block_start:count] @ vector <= max_cosine):
                selected[count] = vector
                count += 1
    return selected[:count]


def _mean_neighbour_cosines(pivots: np.ndarray) -> np.ndarray:
    """Return each pivot's mean cosine with the pivots within twice its nearest-neighbour distance.

    This corrects for hubness: pivots near the centre of a dense cluster would otherwise be the
    nearest to all of its vectors.
    """
    means = []
    for indices in _split_into_blocks(np.arange(len(pivots))):
        distances = 1 - pivots[indices] @ pivots.T
        distances[np.arange(len(indices)), indices] = np.inf
        means.append(
            1
            - distances.mean(
                axis=1, where=distances <= 4 * distances.min(axis=1, keepdims=True)
            )
        )
    return np.concatenate(means)


def _perturb_to_cosine(
    vectors: np.ndarray, pivots: np.ndarray, cosine: float
) -> np.ndarray:
    """Rotate each unit vector to the given cosine similarity, along a difference of two pivots."""
    indices = np.arange(len(vectors))
    directions = pivots[indices % len(pivots)] - pivots[(indices + 1) % len(pivots)]
    directions -= np.sum(directions * vectors, axis=1, keepdims=True) * vectors
    directions /= np.linalg.norm(directions, axis=1, keepdims=True).clip(min=1e-300)
    return cosine * vectors + math.sqrt(1 - cosine**2) * directions


def _split_into_blocks(rows: np.ndarray) -> list[np.ndarray]:
    """Split rows into blocks whose similarities with all rows fit in about ``BLOCK_ELEMENTS``."""
    return np.array_split(rows, min(len(rows) ** 2 // BLOCK_ELEMENTS + 1, len(rows)))
