"""Feature extraction for the two views of the quality classifier.

Content features use only the text, and metadata features only other columns. Each is a struct of
``dense``, a few numeric features, and ``sparse``, 32-bit hashes of the document's words or values.
"""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct
from pyspark.sql.types import StructType

from pesoledger.llm.texts import (
    Words,
    flatten,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    mix64,
    segment_sums,
)

FEATURES_SCHEMA = "dense array<float>, sparse array<int>"

# Number of most frequent words per text to use as sparse features.
NUM_TOP_WORDS = 32

# Byte classes whose frequencies are features. Each punctuation mark has its own class, and all
# unlisted bytes share one extra class.
_BYTE_CLASSES = [
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    *(mark.encode() for mark in string.punctuation),
]
_BYTE_TO_CLASS = bytes(
    next(
        (index for index, members in enumerate(_BYTE_CLASSES) if byte in members),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)

# Lower bounds, in bytes, of the word-length buckets after the first.
_WORD_LENGTHS = (3, 4, 5, 7, 10, 15, 25)

# Word n-gram sizes to check for repetition.
_REPEAT_WIDTHS = (1, 2, 4)


def content_features(texts: pa.Array) -> pa.Array:
    """Extract the most frequent words and dense features in [0, 1] from each full text.

    The dense features are the square roots of the relative frequencies of each byte class, each
    word-length bucket, repeated word n-grams, and consecutive duplicate words.
    """
    data, offsets = flatten(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
    words = Words.split(texts)
    hashes = words.hashes()
    n_words = np.maximum(np.diff(words.offsets), 1)
    length_buckets = np.searchsorted(_WORD_LENGTHS, np.diff(words.bounds) - 1, "right")
    salted_hashes = _salt_hashes_by_text(hashes, words.offsets)
    frequencies = [
        _class_frequencies(byte_classes, offsets, len(_BYTE_CLASSES) + 1),
        _class_frequencies(length_buckets, words.offsets, len(_WORD_LENGTHS) + 1),
        *(
            _count_repeated_ngrams(words, hashes, width) / n_words
            for width in _REPEAT_WIDTHS
        ),
        _count_adjacent_duplicates(salted_hashes, words.offsets) / n_words,
    ]
    dense = np.sqrt(np.column_stack(frequencies), dtype=np.float32)
    vectors = pa.ListArray.from_arrays(
        dense.shape[1] * np.arange(len(texts) + 1), dense.ravel()
    )
    return pa.StructArray.from_arrays(
        [vectors, _top_words(salted_hashes, len(texts))], ["dense", "sparse"]
    )


def metadata_features(fields: Sequence[str]) -> Column:
    """Hash each metadata field into a sparse feature, treating null as a distinct value."""
    if "text" in fields:
        raise ValueError("the text is not metadata")
    hashes = (F.hash(lit(name), col(name).cast("string")) for name in fields)
    return struct(array(), array(*hashes)).cast(StructType.fromDDL(FEATURES_SCHEMA))


def _top_words(salted_hashes: np.ndarray, n_texts: int) -> pa.Array:
    """Return the hashes of each text's most frequent words, breaking ties by lowest hash."""
    words, word_counts = np.unique(salted_hashes, return_counts=True)
    text_ids = (words >> 40).view(np.int64)
    offsets = np.searchsorted(text_ids, np.arange(n_texts + 1))
    order = np.argsort((text_ids << 40) - word_counts, kind="stable")
    n_selected = np.diff(offsets).clip(max=NUM_TOP_WORDS)
    selected = words[order[concat_ranges(offsets[:-1], n_selected)]]
    return pa.ListArray.from_arrays(
        counts_to_offsets(n_selected), selected.astype(np.int32)
    )


def _class_frequencies(
    class_ids: np.ndarray, offsets: np.ndarray, n_classes: int
) -> np.ndarray:
    bins = np.repeat(n_classes * np.arange(len(offsets) - 1), np.diff(offsets))
    bins += class_ids
    counts = np.bincount(bins, minlength=n_classes * (len(offsets) - 1)).reshape(
        -1, n_classes
    )
    return counts / np.maximum(np.diff(offsets), 1)[:, None]


def _salt_hashes_by_text(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Prefix each hash with its text index, so hashes differ across texts and sort by text."""
    return (parent_indices(offsets).view(np.uint64) << 40) | (hashes >> 24)


def _count_adjacent_duplicates(keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[1:] = keys[1:] == keys[:-1]
    return segment_sums(is_duplicate, offsets, np.int64)


def _count_repeated_ngrams(words: Words, hashes: np.ndarray, width: int) -> np.ndarray:
    starts, ends, offsets = words.shingles(width)
    ngram_hashes = hashes[starts]
    for position in range(1, width):
        ngram_hashes = (
            mix64(ngram_hashes) + hashes[np.minimum(starts + position, ends - 1)]
        )
    return _count_adjacent_duplicates(
        np.sort(_salt_hashes_by_text(ngram_hashes, offsets)), offsets
    )
