"""Bloom filters that drop rows with no matching join key before a shuffle.

The join keys are collected into a Bloom filter of bounded size: an array of 64-bit words, where
each key sets three bits in a single word. The join then drops any false positives. Spark injects
such a runtime filter automatically only when the other side is at most a few megabytes.

The filter is a scalar subquery in plain SQL, so it can be embedded in a view and is rebuilt from
the current keys on every read.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, col, expr

# Caps the filter at 8 MB. It is sent to the executors with the tasks.
MAX_WORDS = 2**20

# Target load factor, which gives a false positive rate of 1 in 500.
KEYS_PER_WORD = 2

# At this load factor the false positive rate is about 50%, too high to justify scanning the keys.
MAX_KEYS_PER_WORD = 32


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter sized in 64-bit ``words``. Keys are SQL expressions and must share a type."""

    words: int

    @classmethod
    def for_keys(cls, count: int) -> Self | None:
        """Return a filter sized for about ``count`` distinct keys, or None if that is too many."""
        if count > MAX_WORDS * MAX_KEYS_PER_WORD:
            return None
        return cls(min(max(count // KEYS_PER_WORD, 64), MAX_WORDS))

    def query(self, relation: str, key: str) -> str:
        """Return a scalar SQL query that builds the filter from the keys in ``relation``."""
        return f"""
SELECT transform(sort_array(collect_list(struct(place, bits))), word -> word.bits)
FROM (
    SELECT place, bit_or(bits) AS bits
    FROM (
        SELECT {self._place(key)} AS place, {_bitmask_sql(key)} AS bits FROM {relation}
        UNION ALL
        SELECT int(id), 0L FROM range(0, {self.words}, 1, 1))
    GROUP BY place)"""

    def admits(self, bitset: str, key: str) -> str:
        """Return SQL that tests whether ``key`` might be in ``bitset``, a result of ``query``."""
        return f"(~{bitset}[{self._place(key)}] & {_bitmask_sql(key)}) = 0"

    def marked(self, df: DataFrame, keys: DataFrame, key: str, flag: str) -> DataFrame:
        """Add a ``flag`` column that is true if ``key`` is in ``keys`` or is a false positive."""
        bitset = df.sparkSession.sql(self.query("{keys}", key), keys=keys).scalar()
        return df.withColumn(flag, bitset).withColumn(
            flag, expr(self.admits(flag, key))
        )

    def _place(self, key: str) -> str:
        return f"int(shiftrightunsigned(xxhash64({key}), 18) % {self.words})"


def create_bloom_filters(
    df: DataFrame, keys: list[str]
) -> dict[str, BloomFilter | None]:
    """Size a Bloom filter for each key column, estimating cardinalities in a single pass."""
    distinct_counts = df.agg(*map(approx_count_distinct, keys)).first()
    return dict(zip(keys, map(BloomFilter.for_keys, distinct_counts)))


def prefilter_parent(parent_df: DataFrame, child_df: DataFrame, key: str) -> DataFrame:
    """Keep the parent rows whose ``key`` appears in ``child_df``. Unmatched rows may remain."""
    keys_df = child_df.select(col(key).try_cast(parent_df.schema[key].dataType))
    if (bloom := create_bloom_filters(keys_df, [key])[key]) is None:
        return parent_df
    return (
        bloom.marked(parent_df, keys_df, key, "_may_match")
        .filter("_may_match")
        .drop("_may_match")
    )


def _bitmask_sql(key: str) -> str:
    bits = (
        f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    return f"({' | '.join(bits)})"
