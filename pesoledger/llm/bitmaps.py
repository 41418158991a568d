"""Batches of compressed bitmaps stored in one contiguous array.

Each bitmap stores only its nonzero 16-bit words, as 32-bit entries with the word index in the upper
half. An isolated member takes four bytes, and a dense run takes two bits per member.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from pesoledger.llm.texts import unflatten, flatten, parent_indices, segment_sums

# Exclusive upper bound on member values.
CAPACITY = 2**20


@dataclass(frozen=True)
class Bitmaps:
    """A batch in which bitmap ``i`` is the sorted slice ``entries[offsets[i]:offsets[i + 1]]``."""

    entries: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, bitmap_ids: np.ndarray, members: np.ndarray, count: int) -> Self:
        """Build ``count`` bitmaps, setting bit ``members[i]`` in bitmap ``bitmap_ids[i]``."""
        return cls._gathered(
            bitmap_ids, (members >> 4 << 16) | (1 << (members & 15)), count
        )

    @classmethod
    def from_arrow(cls, values: pa.Array) -> Self:
        data, offsets = flatten(values)
        return cls(data.view("<u4"), offsets // 4)

    def to_arrow(self) -> pa.Array:
        return unflatten(self.entries.view(np.uint8), 4 * self.offsets).cast(
            pa.binary()
        )

    def merged(self, group_ids: np.ndarray, count: int) -> Self:
        """Return ``count`` bitmaps, each the bitwise OR of the bitmaps with that group id."""
        return self._gathered(
            group_ids[parent_indices(self.offsets)], self.entries, count
        )

    def popcounts(self) -> np.ndarray:
        """Return the number of set bits in each bitmap."""
        return segment_sums(
            np.bitwise_count(self.entries.astype(np.uint16)), self.offsets, np.int64
        )

    def members(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bitmap id and member value of every set bit (the inverse of ``of``)."""
        word_bytes = self.entries.astype("<u2").view(np.uint8)
        bits = np.flatnonzero(np.unpackbits(word_bytes, bitorder="little").view(bool))
        idx = bits >> 4
        return parent_indices(self.offsets)[idx], (self.entries[idx] >> 16 << 4) | (
            bits & 15
        )

    @classmethod
    def _gathered(cls, bitmap_ids: np.ndarray, entries: np.ndarray, count: int) -> Self:
        keyed_entries = np.sort((bitmap_ids.astype(np.int64) << 32) | entries)
        group_starts = np.flatnonzero(np.diff(keyed_entries >> 16, prepend=-1))
        words = np.bitwise_or.reduceat(keyed_entries, group_starts)
        return cls(
            words.astype("<u4"), np.searchsorted(words >> 32, np.arange(count + 1))
        )
