"""Count keys across a corpus and sum their log-probabilities per document.

A key is the unit a language model predicts, such as a word or a byte with its context. A
``KeyExtractor`` returns the keys of a batch of texts and their per-text offsets.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    length,
    monotonically_increasing_id,
    octet_length,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pesoledger.llm.texts import parent_indices, iter_slices, segment_sums
from pesoledger.llm.workers import apply_text_udf, prepare_workers, sanitize_text
from pesoledger.operators.skew import join_parent
from pesoledger.sources.scratch import materialise

KeyExtractor = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

# Adds ``log10_p`` and the ``known`` flag to a DataFrame of distinct ``key`` values.
KeyScorer = Callable[[DataFrame], DataFrame]

# A task merges its buffered counts above twice this many rows, and flushes if still over the limit.
_MAX_BUFFERED_KEYS = 2**20
_COUNTING_BYTES = 4 * 2**20


def count_keys(docs: DataFrame, extract_keys: KeyExtractor, key_type: str) -> DataFrame:
    """Return a materialised table of each ``key`` (of ``key_type``) and its corpus ``count``."""
    prepare_workers(docs.sparkSession)
    schema = StructType.fromDDL(f"key {key_type}, count long")
    arrow_schema = to_arrow_schema(schema)

    def merge_counts(counts: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(counts).group_by("key", use_threads=False)
        totals = grouped.aggregate([("count", "sum")])
        return pa.table([totals["key"], totals["count_sum"]], arrow_schema)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = [arrow_schema.empty_table()]
        for batch in batches:
            for text_slice in iter_slices(batch["text"], _COUNTING_BYTES):
                buffer.append(
                    pa.table(
                        _value_counts(extract_keys(batch["text"][text_slice])[0]),
                        arrow_schema,
                    )
                )
                if sum(map(len, buffer)) > 2 * _MAX_BUFFERED_KEYS:
                    buffer = [merge_counts(buffer)]
                if len(buffer[0]) > _MAX_BUFFERED_KEYS:
                    yield from buffer[0].to_batches(2**16)
                    buffer = [arrow_schema.empty_table()]
        yield from merge_counts(buffer).to_batches(2**16)
        # Release Arrow's pooled memory, as this worker stays alive alongside those of later stages.
        buffer.clear()
        pa.default_memory_pool().release_unused()

    partial_counts_df = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_partition, schema
    )
    return materialise(
        partial_counts_df.groupBy("key").agg(F.sum("count").alias("count"))
    )


def most_common(counts_df: DataFrame, max_bytes: int) -> DataFrame:
    """Return the top keys, using the lowest power-of-two count cutoff that fits ``max_bytes``."""
    entry_bytes = 16 + octet_length(col("key").cast("string"))
    count_bits = length(F.bin("count"))
    bucket_sizes = counts_df.groupBy(count_bits).agg(F.sum(entry_bytes)).collect()
    total_bytes = 0
    for n_bits, size in sorted(bucket_sizes, reverse=True):
        if (total_bytes := total_bytes + size) > max_bytes:
            return counts_df.where(count_bits > n_bits)
    return counts_df


def sum_log_probs(
    docs: DataFrame,
    extract_keys: KeyExtractor,
    common_df: DataFrame,
    score_keys: KeyScorer,
) -> DataFrame:
    """Return ``doc_id``, ``n_keys``, ``n_known`` and total ``log10_p`` for each row of ``docs``.

    The scored keys in ``common_df``, which must be bounded in size, are broadcast for a map-side
    lookup. The remaining keys are scored and joined as DataFrames. This supports models of any
    size while keeping hot keys out of the join, where they would cause skew.
    """
    spark = docs.sparkSession
    key_type = common_df.schema["key"].dataType.simpleString()
    broadcast_lookup = spark.sparkContext.broadcast(_LogProbLookup(common_df.toArrow()))
    sums_col = apply_text_udf(
        spark,
        lambda texts: broadcast_lookup.value.totals(*extract_keys(texts)),
        f"n_keys long, n_known long, log10_p double, rare array<struct<key {key_type}, uses long>>",
    )
    partial_sums_df = materialise(
        docs.select("doc_id", sums_col.alias("sums")).select(
            monotonically_increasing_id().alias("row"), "doc_id", "sums.*"
        )
    )
    rare_counts_df = partial_sums_df.select("row", inline("rare"))
    rare_scores_df = score_keys(rare_counts_df.select("key").distinct()).select(
        "key", "log10_p", "known"
    )
    rare_sums_df = (
        join_parent(rare_counts_df, rare_scores_df, "key", spread_by=["row"])
        .groupBy("row")
        .agg(
            F.sum(when(col("known"), col("uses"))).alias("more_known"),
            F.sum(col("uses") * col("log10_p")).alias("more_log10_p"),
        )
    )
    return partial_sums_df.join(rare_sums_df, "row", "left").select(
        "doc_id",
        "n_keys",
        (col("n_known") + zeroifnull("more_known")).alias("n_known"),
        (col("log10_p") + zeroifnull("more_log10_p")).alias("log10_p"),
    )


class _LogProbLookup:
    def __init__(self, priced: pa.Table) -> None:
        self._keys = priced["key"].combine_chunks()
        self._index = None
        # Missing keys resolve to index -1, so append a sentinel that adds nothing to the sums.
        self._log10_p = np.append(priced["log10_p"].to_numpy(), 0.0)
        self._known = np.append(priced["known"].to_numpy(), False)

    def totals(self, keys: pa.Array, offsets: np.ndarray) -> pa.Array:
        indices = self._find(keys)
        rare_positions = np.flatnonzero(indices < 0)
        columns = {
            "n_keys": np.diff(offsets),
            "n_known": segment_sums(self._known[indices], offsets, np.int64),
            "log10_p": segment_sums(self._log10_p[indices], offsets),
            "rare": _count_keys_per_text(
                keys.take(rare_positions), np.searchsorted(rare_positions, offsets)
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    def _find(self, keys: pa.Array) -> np.ndarray:
        if self._index is None:
            self._index = pd.Index(self._keys.to_numpy(zero_copy_only=False))
        if pa.types.is_integer(keys.type):
            return self._index.get_indexer(keys.to_numpy())
        encoded = keys.dictionary_encode()
        lookup_indices = self._index.get_indexer(
            encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        return lookup_indices[encoded.indices.to_numpy()]


def _count_keys_per_text(keys: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Return a list of distinct keys and their occurrence counts for each text."""
    encoded = keys.dictionary_encode()
    packed_pairs, counts = np.unique(
        parent_indices(offsets) << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    entries = pa.record_batch(
        {"key": encoded.dictionary.take(packed_pairs % 2**32), "uses": counts}
    )
    entry_offsets = np.searchsorted(packed_pairs >> 32, np.arange(len(offsets)))
    return pa.ListArray.from_arrays(entry_offsets, entries.to_struct_array())


def _value_counts(keys: pa.Array) -> list:
    if pa.types.is_integer(keys.type):
        return list(np.unique(keys.to_numpy(), return_counts=True))
    return pc.value_counts(keys).flatten()
