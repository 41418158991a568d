"""Detect benchmark contamination in documents with size-partitioned MinHash containment search.

An item has leaked into a document if the document contains at least ``threshold`` of the item's
distinct word shingles. MinHash estimates Jaccard similarity, which is a poor proxy for containment
when one set is much larger than the other. Following LSH Ensemble (Zhu et al., 2016), the index is
therefore partitioned by size and the threshold is converted for each partition:

1. Items are partitioned by shingle count, in powers of two.
2. For each partition, documents are split into passages a few times as long as its items. This
   puts a lower bound on the Jaccard similarity of a leak, regardless of document length.
3. Each partition uses enough MinHash values to keep the false negative probability below
   ``miss_chance``. A document is a candidate if any passage collides with the item on any value.
4. Candidates are verified against the words of the full document, so there are no false positives.

Many items may share a template, such as "which of the following is true". Template shingles are
excluded from the index so that a document that merely uses the phrase is not a candidate for all of
those items. Step 3 compensates with more hash values, and step 4 still counts these shingles.

Text is lowercased and tokenized on punctuation, symbols and whitespace. In scripts written without
spaces, each character is a word. An item shorter than the shingle width becomes a single narrower
shingle. Such items get one partition per width, in which each passage is a single shingle.
"""

import copy
import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    size,
    xxhash64,
)

from pesoledger.llm.selection import exclude_by_keys, row_key
from pesoledger.llm.texts import (
    PUNCTUATION_SPLIT_TABLE,
    Words,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    mix64,
)
from pesoledger.llm.workers import apply_text_udf, sanitize_text
from pesoledger.sources.scratch import materialise

# Passage size in shingles, as a multiple of the partition's minimum item size.
PASSAGE_RATIO = 4

# A shingle shared by more than this many items is treated as part of a template.
TEMPLATE_ITEMS = 16

# Non-ASCII word separators, and scripts written without spaces between words.
_OTHER_SEPARATORS = r"[^\x00-\x7f\PP]|[^\x00-\x7f\PS]|[^\x00-\x7f\PZ]|\x{85}"
_UNSPACED = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)

_MATCH_SCHEMA = "struct<item_id: long, item_shingles: long, shared_shingles: long>"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match criteria and resource limits for the leak search.

    Items with fewer than ``min_item_words`` words are skipped; see ``find_skipped_items``. Increase
    it for benchmarks with items such as "yes", which would otherwise match almost every document.

    Items are indexed and broadcast in blocks of at most ``block_bytes``; a larger item gets its own
    block. Each block requires one pass over the documents and no shuffle.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_chance: float = 1e-6
    block_bytes: int = 8 * 2**20
    min_item_words: int = 1

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_chance < 1
        ):
            raise ValueError(f"cannot search with {self}")

    def hashes_needed(
        self, item_sizes: np.ndarray, indexed_sizes: np.ndarray, passage_size: int
    ) -> int:
        """Return the number of MinHash values needed to detect a leak, even across many passages.

        Sizes are shingle counts. Assumes the worst case, in which every shingle missing from the
        leak is an indexed one.
        """
        similarity = (indexed_sizes - (1 - self.threshold) * item_sizes) / (
            indexed_sizes + passage_size
        )
        return math.ceil(-math.log(self.miss_chance) / similarity.min())

    def dispensable(self, item_sizes: np.ndarray) -> np.ndarray:
        """Return how many shingles per item can go unindexed while at most doubling the hash count."""
        return np.ceil(item_sizes * self.threshold / (2 - self.threshold)) - 1


def find_leaks(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) found in it.

    The columns are ``doc_id``, ``item_id``, ``item_shingles``, ``shared_shingles`` and their ratio
    ``containment``. Texts without words never match, and null ids are passed through. Duplicate
    documents are reported once per occurrence; duplicate items are deduplicated.
    """
    block_dfs = [
        docs.select("doc_id", inline(matches))
        for matches in _matches_by_block(items, config)
    ]
    return reduce(DataFrame.union, block_dfs).withColumn(
        "containment", col("shared_shingles") / col("item_shingles")
    )


def drop_leaks(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop documents in which ``find_leaks`` finds an item, leaving other rows unchanged."""
    leak_conditions = [
        size(matches) > 0 for matches in _matches_by_block(items, config)
    ]
    if len(leak_conditions) == 1:
        return docs.where(~leak_conditions[0])
    # A single combined filter would load every block into worker memory at once.
    leaked_keys = reduce(
        DataFrame.union,
        [docs.where(condition).select(row_key()) for condition in leak_conditions],
    )
    return exclude_by_keys(docs, materialise(leaked_keys.toDF("key").distinct()))


def find_skipped_items(
    items: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return ``item_id`` and ``n_words`` for items with no words or too few to search for."""
    word_count = apply_text_udf(
        items.sparkSession, lambda texts: pa.array(_word_counts(texts)), "long"
    )
    word_counts_df = items.select("item_id", word_count.alias("n_words"))
    return word_counts_df.where(col("n_words") < max(config.min_item_words, 1))


class Shingles:
    """Word shingles for a batch of texts, as hashes for searching and bytes for verification."""

    def __init__(self, texts: pa.Array, width: int) -> None:
        self._words = _words(texts)
        self._full_width = width
        self._word_hashes, self._data = self._words.hashes(), self._words.data.tobytes()
        self._cut(width)

    def narrowed(self, width: int) -> Self:
        """Return shingles of a smaller ``width``, each hashed like a text of only those words."""
        if width == self.width:
            return self
        narrow = copy.copy(self)
        narrow._cut(width)
        return narrow

    def of(self, text_idx: int) -> set[bytes]:
        text_slice = slice(*self.offsets[text_idx : text_idx + 2])
        spans = zip(self._starts[text_slice].tolist(), self._stops[text_slice].tolist())
        return {self._data[start:stop] for start, stop in spans}

    def _cut(self, width: int) -> None:
        word_starts, word_stops, self.offsets = self._words.shingles(width)
        combined = np.zeros(len(word_starts), np.uint64)
        for position in range(self._full_width):
            combined *= np.uint64(0x9E3779B97F4A7C15)
            combined += self._word_hashes[
                np.minimum(word_starts + position, word_stops - 1)
            ]
        self.width, self.hashes = width, mix64(combined).astype(np.uint32)
        self._starts, self._stops = (
            self._words.bounds[word_starts],
            self._words.bounds[word_stops],
        )


class SizePartition:
    """Inverted index from MinHash values to items of similar size."""

    def __init__(
        self, passage_size: int, item_indices: np.ndarray, signatures: np.ndarray
    ) -> None:
        self.passage_size = passage_size
        self.hash_count = len(signatures)
        keys = self._keys(signatures)
        distinct_keys, counts = np.unique(keys, return_counts=True)
        self._distinct = pd.Index(distinct_keys)
        self._offsets = counts_to_offsets(counts)
        self._items = np.tile(item_indices, self.hash_count)[np.argsort(keys)]

    def probe(
        self, signatures: np.ndarray, texts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (text, item) index pairs that share a MinHash value.

        ``texts`` maps each passage to its text index. Buckets are expanded one text at a time, so
        memory use is bounded by the size of the partition.
        """
        key_buckets = self._distinct.get_indexer(self._keys(signatures))
        hits = np.flatnonzero(key_buckets >= 0)
        text_indices, buckets = np.divmod(
            np.unique(texts[hits % len(texts)] << 32 | key_buckets[hits]), 2**32
        )
        matched_texts, text_starts = np.unique(text_indices, return_index=True)
        for text_idx, text_buckets in zip(
            matched_texts.tolist(), np.split(buckets, text_starts[1:])
        ):
            starts = self._offsets[text_buckets]
            stops = self._offsets[text_buckets + 1]
            for item_idx in np.unique(
                self._items[concat_ranges(starts, stops - starts)]
            ).tolist():
                yield text_idx, item_idx

    def _keys(self, signatures: np.ndarray) -> np.ndarray:
        row_prefixes = np.arange(self.hash_count)[:, None] << 32
        return (row_prefixes | signatures[: self.hash_count]).ravel()


class ItemIndex:
    """Search index over one block of benchmark items."""

    def __init__(self, items: pa.Table, config: LeakSearchConfig) -> None:
        self._search = config
        self._ids = items["item_id"].combine_chunks()
        texts = items["text"].combine_chunks()
        self._shingles = Shingles(texts, config.shingle_words)
        item_sizes, item_indices, hashes = _drop_template_shingles(
            self._shingles, config
        )
        indexed_sizes = np.bincount(item_indices, minlength=len(items))
        n_words = _word_counts(texts)
        partition_keys = np.column_stack(
            [n_words.clip(max=config.shingle_words), np.frexp(indexed_sizes)[1] - 1]
        )
        is_searchable = n_words >= max(config.min_item_words, 1)
        self._partitions: dict[int, list[SizePartition]] = {}
        for width, log2_size in np.unique(
            partition_keys[is_searchable], axis=0
        ).tolist():
            is_member = is_searchable & np.all(
                partition_keys == (width, log2_size), axis=1
            )
            members = np.flatnonzero(is_member)
            passage_size = 1
            hash_count = 1
            if width == config.shingle_words:
                passage_size = PASSAGE_RATIO << log2_size
                hash_count = config.hashes_needed(
                    item_sizes[members], indexed_sizes[members], passage_size
                )
            starts = counts_to_offsets(indexed_sizes[members])[:-1]
            signatures = _min_hashes(
                hashes[is_member[item_indices]], starts, hash_count
            )
            partition = SizePartition(passage_size, members, signatures)
            self._partitions.setdefault(width, []).append(partition)

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return the list of items contained in each text."""
        full_width_shingles = Shingles(texts, self._search.shingle_words)
        verified = []
        for shingles in map(full_width_shingles.narrowed, self._partitions):
            for text_idx, pairs in groupby(
                self.candidates(shingles), key=lambda pair: pair[0]
            ):
                text_shingles = shingles.of(text_idx)
                for _, item_idx in pairs:
                    item_shingles = self._shingles.of(item_idx)
                    n_shared = len(item_shingles & text_shingles)
                    if n_shared / len(item_shingles) >= self._search.threshold:
                        verified.append(
                            (text_idx, item_idx, len(item_shingles), n_shared)
                        )
        text_indices, item_idx, item_sizes, n_shared = (
            np.array(sorted(verified), np.int64).reshape(-1, 4).T
        )
        match_structs = pa.StructArray.from_arrays(
            [self._ids.take(item_idx), item_sizes, n_shared],
            ["item_id", "item_shingles", "shared_shingles"],
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(text_indices, np.arange(len(texts) + 1)), match_structs
        )

    def candidates(self, shingles: Shingles) -> Iterator[tuple[int, int]]:
        """Return candidate (text, item) index pairs, ordered by text."""
        partitions = self._partitions.get(shingles.width)
        if not partitions or not len(shingles.hashes):
            return iter(())
        hash_count = max(partition.hash_count for partition in partitions)
        offsets, passage_size, signatures, probes = shingles.offsets, 1, None, []
        for partition in partitions:
            step = partition.passage_size // passage_size
            passage_counts = (np.diff(offsets) + step - 1) // step
            starts = concat_ranges(offsets[:-1], passage_counts, step)
            if signatures is None:
                signatures = _min_hashes(shingles.hashes, starts, hash_count)
            else:
                # A passage's signature is the element-wise minimum of its sub-passage signatures.
                last_indices = np.repeat(offsets[1:] - 1, passage_counts)
                subpassages = (
                    np.minimum(starts + i, last_indices) for i in range(step)
                )
                signatures = reduce(
                    np.minimum,
                    (signatures.take(indices, axis=1) for indices in subpassages),
                )
            offsets = counts_to_offsets(passage_counts)
            passage_size = partition.passage_size
            probes.append(partition.probe(signatures, parent_indices(offsets)))
        return heapq.merge(*probes)


def _words(texts: pa.Array) -> Words:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _OTHER_SEPARATORS, " "
    )
    return Words.split(
        pc.replace_substring_regex(normalized, _UNSPACED, r" \0 "),
        PUNCTUATION_SPLIT_TABLE,
    )


def _word_counts(texts: pa.Array) -> np.ndarray:
    return np.diff(_words(texts).offsets)


def _min_hashes(hashes: np.ndarray, starts: np.ndarray, hash_count: int) -> np.ndarray:
    """Compute MinHash signatures with ``hash_count`` rows and one column per segment in ``starts``."""
    multipliers = (
        mix64(np.arange(1, hash_count + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    return np.stack(
        [np.minimum.reduceat(hashes * multiplier, starts) for multiplier in multipliers]
    )


def _drop_template_shingles(
    shingles: Shingles, config: LeakSearchConfig
) -> tuple[np.ndarray, ...]:
    """Return per-item distinct shingle counts, and the item index and hash of each retained shingle."""
    item_indices, hashes = np.divmod(
        np.unique(parent_indices(shingles.offsets) << 32 | shingles.hashes), 2**32
    )
    item_sizes = np.bincount(item_indices, minlength=len(shingles.offsets) - 1)
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    frequency_order = np.lexsort((-counts[inverse], item_indices))
    hashes = hashes[frequency_order]
    frequencies = counts[inverse[frequency_order]]
    ranks = np.arange(len(item_indices)) - counts_to_offsets(item_sizes)[item_indices]
    keep_mask = (frequencies <= TEMPLATE_ITEMS) | (
        ranks >= config.dispensable(item_sizes)[item_indices]
    )
    return item_sizes, item_indices[keep_mask], hashes[keep_mask].astype(np.uint32)


def _matches_by_block(items: DataFrame, config: LeakSearchConfig) -> Iterator[Column]:
    spark = items.sparkSession

    def build_match_column(block: pa.Table) -> Column:
        broadcast_index = spark.sparkContext.broadcast(ItemIndex(block, config))
        return apply_text_udf(
            spark,
            lambda texts: broadcast_index.value.matches(texts),
            f"array<{_MATCH_SCHEMA}>",
        )

    distinct_items = items.select(
        col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    return map(
        build_match_column, _split_into_blocks(distinct_items, config.block_bytes)
    )


def _split_into_blocks(
    items: DataFrame, max_bytes: int, seed: int = 0
) -> Iterator[pa.Table]:
    """Hash-partition items recursively until each block's measured size is small enough to collect."""
    # Apply a minimum size, since even a very short item's signature is as large as a paragraph's.
    item_bytes = greatest(octet_length("text"), lit(256))
    n_items, total_bytes = items.agg(count("*"), F.sum(item_bytes)).first()
    if n_items <= 1 or total_bytes <= max_bytes:
        yield items.toArrow()
        return
    n_blocks = min(math.ceil(1.1 * total_bytes / max_bytes), n_items)
    bucket = pmod(xxhash64(lit(seed), "item_id", "text"), lit(n_blocks))
    for block_idx in range(n_blocks):
        yield from _split_into_blocks(
            items.where(bucket == block_idx), max_bytes, seed + 1
        )
