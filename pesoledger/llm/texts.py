"""Vectorized byte, word and n-gram operations on batches of texts.

The items of all texts are stored in one flat array. An ``offsets`` array of length
``len(texts) + 1`` marks where each text's items start and end.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough that arrays with one element per byte of a slice fit in the CPU cache.
SLICE_BYTES = 2**20

SPACE = ord(" ")
WHITESPACE = b"\t\n\v\f\r "


def make_split_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps word separators to spaces."""
    upper = string.ascii_uppercase.encode()
    lower = string.ascii_lowercase.encode()
    return bytes.maketrans(upper + separators, lower + b" " * len(separators))


WHITESPACE_SPLIT_TABLE = make_split_table(WHITESPACE)
PUNCTUATION_SPLIT_TABLE = make_split_table(WHITESPACE + string.punctuation.encode())
NON_LETTER_SPLIT_TABLE = make_split_table(
    WHITESPACE + (string.punctuation + string.digits).encode()
)


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert ``flatten``, returning a binary array that is a zero-copy view of ``data``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, up to ``max_bytes`` each. A longer text gets its own slice."""
    offsets = counts_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the text that each item belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges of ``counts[i]`` values starting at ``starts[i]`` with stride ``step``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - step * offsets[:-1], counts) + np.arange(
        0, step * offsets[-1], step
    )


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum the values of each text, returning 0 for texts with no values."""
    non_empty = offsets[1:] > offsets[:-1]
    totals = np.zeros(len(non_empty), dtype or values.dtype)
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def byte_ngrams(
    texts: pa.Array, length: int, padding: bytes, suffix: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``length``-byte n-gram ending at each byte of each text, and per-text offsets.

    Each text has ``suffix`` appended, and ``padding`` supplies the context before its first byte.
    N-grams are packed into unsigned integers with the last byte in the least significant position.
    """
    prefix_scalar, suffix_scalar, separator = (
        pa.scalar(value, pa.large_binary())
        for value in (padding * (length - 1), suffix, b"")
    )
    padded = pc.binary_join_element_wise(
        prefix_scalar, texts.cast(pa.large_binary()), suffix_scalar, separator
    )
    data, offsets = flatten(padded)
    is_valid_start = np.ones(len(data), bool)
    for distance in range(1, length):
        is_valid_start[offsets[1:] - distance] = False
    ngrams = _sliding_uint64(data).astype(np.uint64)[is_valid_start]
    ngrams >>= 64 - 8 * length
    return ngrams, offsets - (length - 1) * np.arange(len(offsets))


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, each stored in ``data`` with one trailing space.

    Word ``i`` starts at byte ``bounds[i]``, and text ``t`` starts at word ``offsets[t]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, table: bytes = WHITESPACE_SPLIT_TABLE) -> Self:
        space, empty = (pa.scalar(value, texts.type) for value in (" ", ""))
        data, offsets = flatten(pc.binary_join_element_wise(texts, empty, space))
        data = np.frombuffer(data.tobytes().translate(table), np.uint8)
        is_space = data == SPACE
        extra_spaces = np.flatnonzero(is_space & np.roll(is_space, 1))
        data = np.delete(data, extra_spaces)
        offsets = offsets - np.searchsorted(extra_spaces, offsets)
        bounds = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
        return cls(data, bounds, np.searchsorted(bounds, offsets))

    def each(self) -> pa.Array:
        """Return every word, including its trailing space."""
        return unflatten(self.data, self.bounds)

    def texts(self) -> pa.Array:
        """Return each text as its words joined by single spaces."""
        untrimmed = unflatten(self.data, self.bounds[self.offsets])
        return pc.ascii_rtrim(untrimmed.view(pa.large_string()), " ")

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        block_counts = (np.diff(self.bounds) + 7) // 8
        starts = concat_ranges(self.bounds[:-1], block_counts, 8)
        remaining_bytes = (np.repeat(self.bounds[1:], block_counts) - starts).view(
            np.uint64
        )
        blocks = _sliding_uint64(self.data)[starts] >> (
            64 - 8 * np.minimum(remaining_bytes, 8)
        )
        return segment_sums(
            mix64(mix64(blocks) + remaining_bytes), counts_to_offsets(block_counts)
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and exclusive end word index of each shingle, and per-text offsets.

        A shingle is ``width`` consecutive words. A shorter text is a single shingle, and a text
        without words has none.
        """
        word_counts = np.diff(self.offsets)
        shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        starts = concat_ranges(self.offsets[:-1], shingle_counts)
        return (
            starts,
            starts + np.repeat(np.minimum(word_counts, width), shingle_counts),
            counts_to_offsets(shingle_counts),
        )


def _sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window starting at each position as a big-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=1)
