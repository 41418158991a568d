"""Near-duplicate document detection with SimHash (Charikar, 2002).

Texts are split on ASCII whitespace and A-Z is lowercased. Each shingle of ``shingle_words``
consecutive words is joined with spaces and hashed with XXH64; a shorter text is a single shingle.
A fingerprint bit is set if it is set in more than half of the shingle hashes, so ties give 0 and a
text without words has fingerprint 0. Two documents are linked if the Hamming distance between
their fingerprints is at most ``max_distance``.

Fingerprints are deduplicated before the search, so exact duplicates do not add to its cost.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, col, lower, lpad, struct
from xxhash import xxh64_intdigest

from pesoledger.llm.components import roots, with_component_id
from pesoledger.llm.selection import deduplicate_by_keys, row_key
from pesoledger.llm.texts import Words, parent_indices
from pesoledger.llm.vantage import find_close_pairs, find_spanning_links
from pesoledger.llm.workers import apply_text_udf
from pesoledger.sources.scratch import materialise

SEED = 42

_BYTE_TO_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.float64)
_SHINGLE_BATCH_SIZE = 2**16


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, hex ``fingerprint`` and ``component_id`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, including its own, or
    null if all of those ids are null. Duplicate rows are preserved.
    """
    fingerprints_df = materialise(
        _compute_fingerprints(docs, shingle_words).drop("key")
    )
    components_df = with_component_id(
        fingerprints_df, find_spanning_links(fingerprints_df, max_distance), "doc_id"
    )
    fingerprint = lower(lpad(F.hex("node"), 16, "0"))
    return components_df.select(
        "doc_id", fingerprint.alias("fingerprint"), "component_id"
    )


def near_duplicate_pairs(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``other_id`` and ``distance`` for linked pairs of distinct fingerprints.

    Each fingerprint is represented by its smallest document id, so duplicates add no extra pairs.
    """
    fingerprints_df = _compute_fingerprints(docs, shingle_words)
    nodes_df = materialise(
        fingerprints_df.groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    )
    distance = bit_count(col("node").bitwiseXOR(col("other")))
    return (
        find_close_pairs(nodes_df, max_distance)
        .join(nodes_df, "node")
        .join(nodes_df.toDF("other", "other_id"), "other")
        .select("doc_id", "other_id", distance.alias("distance"))
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one unmodified row per group: the one with the smallest id (nulls last)."""
    sort_key = struct(col("doc_id").isNull().alias("lacks_id"), "doc_id", "key")
    fingerprints_df = _compute_fingerprints(docs, shingle_words)
    nodes_df = materialise(
        fingerprints_df.groupBy("node").agg(F.min(sort_key).alias("first"))
    )
    components_df = nodes_df.join(
        roots(find_spanning_links(nodes_df, max_distance)), "node", "left"
    )
    canonical_df = components_df.groupBy(coalesce("root", "node")).agg(
        F.min("first").alias("first")
    )
    return deduplicate_by_keys(docs, canonical_df.select("first.key"))


def fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    """Compute the SimHash fingerprint of each text as a signed 64-bit integer."""
    words = Words.split(texts)
    starts, ends, offsets = words.shingles(shingle_words)
    data = words.data.tobytes()
    hashes = np.empty(len(starts), "<u8")
    for batch_start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        spans = zip(
            words.bounds[starts[batch]].tolist(),
            (words.bounds[ends[batch]] - 1).tolist(),
        )
        hashes[batch] = [
            xxh64_intdigest(data[start:stop], SEED) for start, stop in spans
        ]

    # A per-text histogram of each hash byte gives the votes for eight bits at once.
    bin_offsets = 256 * parent_indices(offsets)
    votes = []
    for byte_values in hashes.view(np.uint8).reshape(-1, 8).T:
        counts = np.bincount(bin_offsets + byte_values, minlength=256 * len(texts))
        votes.append(counts.reshape(-1, 256) @ _BYTE_TO_BITS)
    majority = 2 * np.hstack(votes) > np.diff(offsets)[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")
    fingerprint = apply_text_udf(
        docs.sparkSession, partial(fingerprints, shingle_words), "long"
    )
    return docs.select("doc_id", row_key().alias("key"), fingerprint.alias("node"))
