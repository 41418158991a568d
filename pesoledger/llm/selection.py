"""Filter and deduplicate full documents using row keys selected on a narrow projection."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, concat_ws, lit, row_number, xxhash64

from pesoledger.operators.key_filter import BloomFilter
from pesoledger.sources.scratch import materialise


def row_key() -> Column:
    """Build a key that identifies a document even if ``doc_id`` is null or shared by other texts."""
    return concat_ws(":", "doc_id", xxhash64("text"))


def deduplicate_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep one row for each ``row_key`` in the single-column DataFrame ``keys``."""
    key_col = f"key_{uuid4().hex}"
    rank_col = f"place_{uuid4().hex}"
    selected_keys = keys.toDF(key_col).withColumn("stays", lit(True))
    key_counts = (
        docs.groupBy(row_key().alias(key_col))
        .count()
        .join(selected_keys, key_col, "left")
    )
    affected_keys = materialise(
        key_counts.filter(col("stays").isNull() | (col("count") > 1))
    )
    unaffected, candidates = _split_by_bloom_filter(docs, affected_keys, key_col)
    # Spark also applies the window limit before the shuffle, so heavy duplication causes no skew.
    ranked = candidates.withColumn(
        rank_col, row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    excluded_keys = affected_keys.filter(col("stays").isNull())
    deduplicated = ranked.filter(col(rank_col) == 1).join(
        excluded_keys, key_col, "left_anti"
    )
    return unaffected.union(deduplicated.drop(key_col, rank_col))


def exclude_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``row_key`` is not in the single-column DataFrame ``keys``."""
    key_col = f"key_{uuid4().hex}"
    unaffected, candidates = _split_by_bloom_filter(docs, keys.toDF(key_col), key_col)
    return unaffected.union(
        candidates.join(keys.toDF(key_col), key_col, "left_anti").drop(key_col)
    )


def _split_by_bloom_filter(
    docs: DataFrame, keys: DataFrame, key_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split into rows definitely not in ``keys`` and candidate matches, which get ``key_col``.

    Prefiltering with a Bloom filter means only the candidates' texts need to be shuffled. If there
    are too many keys for a size-limited filter, all rows are candidates.
    """
    keyed = docs.withColumn(key_col, row_key())
    flag_col = f"{key_col}_found"
    if (bloom_filter := BloomFilter.for_keys(keys.count())) is None:
        return docs.limit(0), keyed
    flagged = bloom_filter.marked(keyed, keys, key_col, flag_col)
    return flagged.filter(~col(flag_col)).drop(key_col, flag_col), flagged.filter(
        flag_col
    ).drop(flag_col)
