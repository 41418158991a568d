"""Phrase extraction, and phrase sets compact enough to broadcast.

Text is lowercased (ASCII only) and split into clauses on ``. , ; : ! ?`` and line breaks, then into
words on spaces and tabs. A phrase is a word n-gram within a clause, scoped to a language. Its
string key, or spelling, is the language, a newline, and its words joined by single spaces.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import count
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, concat, lit

from pesoledger.llm.tallies import most_common
from pesoledger.llm.texts import (
    WHITESPACE,
    Words,
    unflatten,
    flatten,
    make_split_table,
    parent_indices,
    mix64,
    iter_slices,
)

CLAUSE_ENDS = b".,;:!?\n\v\f\r"

_ENDS_CLAUSE = bytes(byte in CLAUSE_ENDS for byte in range(256))
_CLAUSE_SPLIT_TABLE = make_split_table(WHITESPACE + CLAUSE_ENDS)
_SLICE_BYTES = 4 * 2**20
_MIN_FILTER_WORDS = 2**14

# Each codebook entry counts as more than 16 bytes, so word ids always fit in _WORD_BITS.
_CODEBOOK_BYTES = 8 * 2**20
_WORD_BITS = 21
_CODED_WORDS = 3


@dataclass(frozen=True)
class Clauses:
    """A batch of clauses in one language. Each text in ``words`` is one clause."""

    lang: str
    words: Words

    @classmethod
    def read(cls, batches: Iterator[pa.RecordBatch]) -> Iterator[Self]:
        """Split (``lang``, ``text``) rows into clauses, a few megabytes at a time."""
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for row_slice in iter_slices(texts, _SLICE_BYTES):
                    data, bounds = flatten(texts[row_slice])
                    is_end = np.frombuffer(data.tobytes().translate(_ENDS_CLAUSE), bool)
                    bounds = np.sort(np.concatenate([bounds, np.flatnonzero(is_end)]))
                    yield cls(
                        lang.as_py(),
                        Words.split(unflatten(data, bounds), _CLAUSE_SPLIT_TABLE),
                    )

    def hashes(self) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams starting at each word, for n = 1, 2, and so on."""
        word_hashes = self.words.hashes()
        hashes = np.full(
            len(word_hashes), xxhash.xxh64_intdigest(self.lang.encode()), np.uint64
        )
        while True:
            yield (hashes := mix64(hashes[: len(word_hashes)] + word_hashes))
            word_hashes = word_hashes[1:]

    def spelt(self, length: int, mask: np.ndarray) -> pa.ChunkedArray:
        """Return the ``length``-word n-grams selected by ``mask``, with a space after each word."""
        data, bounds = self.words.data, self.words.bounds
        ngrams = (
            unflatten(data, bounds[start::length]).filter(mask[start::length])
            for start in range(min(length, len(mask)))
        )
        return pa.chunked_array(ngrams, pa.large_binary())


@dataclass(frozen=True)
class PhraseCodebook:
    """Dictionary-encodes the most frequent words, packing up to six into two 64-bit codes.

    The head code holds a phrase's first three words and the tail code the rest. Each id identifies
    a word in one language, so the codes are lossless and much cheaper to shuffle than string keys.
    Entries in ``words`` have a trailing space. Id 0 is the empty word and represents any
    out-of-vocabulary word.
    """

    words: pa.Array = field(default_factory=lambda: pa.array([b""], pa.large_binary()))
    langs: pa.Array = field(default_factory=lambda: pa.array([b""], pa.large_binary()))

    @classmethod
    def of(cls, word_counts: DataFrame) -> Self:
        """Build a codebook of the most frequent words in (``lang``, ``phrase``, ``count``) rows."""
        keyed = word_counts.withColumn("key", concat("phrase", "lang"))
        vocab = (
            most_common(keyed, _CODEBOOK_BYTES)
            .select(concat("phrase", lit(" ")).alias("word"), "lang", "count")
            .toArrow()
            .sort_by([("count", "descending")])
        )
        words, langs = (
            vocab[name].cast(pa.large_binary()).chunks for name in ("word", "lang")
        )
        return cls(
            pa.concat_arrays([cls().words, *words]),
            pa.concat_arrays([cls().langs, *langs]),
        )

    def codes(self, clauses: Clauses) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield head and tail codes of the n-grams starting at each word, for n = 1, 2, and so on.

        The head is 0 if the n-gram cannot be encoded.
        """
        encoded = clauses.words.each().dictionary_encode()
        lookup_keys = prefix_with_language(clauses.lang, encoded.dictionary).to_numpy(
            zero_copy_only=False
        )
        word_ids = self._numbers.get_indexer(lookup_keys).clip(min=0)[
            encoded.indices.to_numpy()
        ]
        for heads in _short_codes(word_ids):
            yield heads, np.broadcast_to(0, len(heads))
        for tails in _short_codes(word_ids[_CODED_WORDS:]):
            yield heads[: len(tails)] * (tails > 0), tails
        for extra_words in count(1):
            yield (np.zeros_like(tails[extra_words:]),) * 2

    def spelt(self, heads: pa.Array, tails: pa.Array) -> pa.Array:
        """Decode each (head, tail) pair to its string key, treating nulls as 0."""
        word_ids = [
            (codes.fill_null(0).to_numpy() >> _WORD_BITS * position) % 2**_WORD_BITS
            for codes in (heads, tails)
            for position in reversed(range(_CODED_WORDS))
        ]
        ngrams = pc.binary_join_element_wise(
            *map(self.words.take, word_ids), self.words[0]
        )
        langs = self.langs.take(word_ids[_CODED_WORDS - 1])
        return pc.ascii_rtrim(
            prefix_with_language(langs, ngrams).cast(pa.string()), " "
        )

    @cached_property
    def _numbers(self) -> pd.Index:
        """Word id lookup, cached because Arrow's ``index_in`` rehashes the vocabulary per slice."""
        return pd.Index(
            prefix_with_language(self.langs, self.words).to_numpy(zero_copy_only=False)
        )


@dataclass(frozen=True)
class PhraseBloomFilter:
    """An approximate phrase set made of Bloom filters, each covering one phrase length.

    There are no false negatives, and false positives are deterministic. The filters are bounded in
    size, so the false positive rate rises as they fill up.
    """

    filters: tuple[tuple[int, np.ndarray], ...] = ()

    def __bool__(self) -> bool:
        return bool(self.filters)

    def __or__(self, other: Self) -> Self:
        return PhraseBloomFilter(self.filters + other.filters)

    def holds(self, length: int, hashes: np.ndarray) -> np.ndarray:
        is_member = np.zeros(len(hashes), bool)
        masks = _bloom_masks(hashes)
        for bitset in (
            bitset for phrase_length, bitset in self.filters if phrase_length == length
        ):
            is_member |= (
                bitset[hashes.view(np.int64) & (len(bitset) - 1)] & masks == masks
            )
        return is_member

    def with_border(self, clauses: Clauses, max_words: int) -> Iterator[np.ndarray]:
        """For each length, yield a mask of the phrases whose proper subphrases are all in the set.

        Masks are indexed by starting word. A selected phrase is either in the set or on its
        negative border. Single words are always selected.
        """
        clause_indices = parent_indices(clauses.words.offsets)
        same_clause = clause_indices[1:] == clause_indices[:-1]
        yield (is_selected := np.ones(len(clause_indices), bool))
        for length, hashes in zip(range(1, max_words), clauses.hashes()):
            starts = np.flatnonzero(is_selected)
            is_member = np.zeros(len(is_selected), bool)
            is_member[starts] = self.holds(length, hashes[starts])
            yield (
                is_selected := is_member[:-1]
                & is_member[1:]
                & same_clause[length - 1 :]
            )

    def lacking(self, phrases: DataFrame, filter_bytes: int) -> Self:
        """Build a new set from the (``lang``, ``phrase``) rows that are missing from this one.

        The bits are computed on the executors, and each filter is capped at ``filter_bytes``.
        """
        max_size = 1 << (filter_bytes // 8).bit_length() - 1
        filter_bc = phrases.sparkSession.sparkContext.broadcast(self)

        def compute_missing_bits(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for clauses in Clauses.read(batches):
                starts = clauses.words.offsets[:-1]
                lengths = np.diff(clauses.words.offsets)
                for length, hashes in zip(
                    range(1, lengths.max() + 1), clauses.hashes()
                ):
                    phrase_hashes = hashes[starts[lengths == length]]
                    new_hashes = phrase_hashes[
                        ~filter_bc.value.holds(length, phrase_hashes)
                    ]
                    yield pa.record_batch(
                        {
                            "length": np.full(len(new_hashes), length, np.int16),
                            "place": (new_hashes & np.uint64(max_size - 1)).astype(
                                np.int32
                            ),
                            "bits": _bloom_masks(new_hashes).view(np.int64),
                        }
                    )

        masks_df = (
            phrases.select("lang", col("phrase").alias("text"))
            .mapInArrow(compute_missing_bits, "length short, place int, bits long")
            .groupBy("length", "place")
            .agg(bit_or("bits"))
        )
        lengths, buckets, masks = (
            column.to_numpy() for column in masks_df.toArrow().columns
        )
        filters = []
        for length in np.unique(lengths).tolist():
            indices = np.flatnonzero(lengths == length)
            size = min(
                max(1 << (len(indices) // 2).bit_length(), _MIN_FILTER_WORDS), max_size
            )
            bitset = np.zeros(size, np.uint64)
            np.bitwise_or.at(
                bitset, buckets[indices] & (size - 1), masks[indices].view(np.uint64)
            )
            filters.append((length, bitset))
        return PhraseBloomFilter(tuple(filters))


def prefix_with_language(langs: pa.Array | str, ngrams: pa.Array) -> pa.Array:
    """Prefix each n-gram with its language and a newline."""
    dtype = pa.large_binary()
    return pc.binary_join_element_wise(
        pc.cast(langs, dtype), ngrams, pa.scalar("\n", dtype)
    )


def _short_codes(numbers: np.ndarray) -> Iterator[np.ndarray]:
    """Yield packed 1-, 2- and 3-gram codes at each position, or 0 if any word is unknown."""
    yield (codes := numbers)
    for _ in range(1, _CODED_WORDS):
        codes, numbers = codes[:-1], numbers[1:]
        yield (codes := (codes << _WORD_BITS | numbers) * ((codes > 0) & (numbers > 0)))


def _bloom_masks(hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the three bits that each hash sets in its 64-bit filter word."""
    one = np.uint64(1)
    return (
        (one << (hashes >> 58))
        | (one << (hashes >> 52 & 63))
        | (one << (hashes >> 46 & 63))
    )
