"""Size estimation, hot key detection and salted joins for skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from pesoledger.operators.key_filter import prefilter_parent

# Hot keys are detected from a sample. Sampling affects only partitioning, never the result.
SAMPLE_FRACTION = 0.01

# Keys with fewer rows than this are not worth salting, regardless of their share of the data.
MIN_HOT_ROWS = 10_000

# Use several salts per shuffle partition, because hashing distributes them unevenly.
SALTS_PER_PARTITION = 4
MAX_SALTS = 8192


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, based on file sizes. It is very large if the size is unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the ``key`` values, including null, that would fill at least half a shuffle partition.

    The result has at most two values per shuffle partition, regardless of table size.
    """
    return find_hot_keys_by_column(df, [key])[key]


def find_hot_keys_by_column(df: DataFrame, keys: Sequence[str]) -> dict[str, list]:
    """Like ``find_hot_keys``, but for several columns of the same type in a single pass."""
    sample_df = df.select(*keys).sample(SAMPLE_FRACTION, seed=0)
    counts_df = sample_df.select(posexplode(array(*keys))).groupBy("pos", "col").count()
    sample_size = counts_df.agg(F.sum("count")).scalar() / len(keys)
    hot_key_rows = counts_df.filter(
        (col("count") * (2 * shuffle_partitions(df)) >= sample_size)
        & (col("count") >= MIN_HOT_ROWS * SAMPLE_FRACTION)
    ).collect()
    return {
        key: [row.col for row in hot_key_rows if row.pos == i]
        for i, key in enumerate(keys)
    }


def salt_count(df: DataFrame) -> int:
    """Return the number of salt values to use per hot key."""
    return min(SALTS_PER_PARTITION * shuffle_partitions(df), MAX_SALTS)


def null_safe_isin(key: str, values: list) -> Column:
    """Like ``isin``, but null matches null and the result is never null."""
    column = col(key)
    non_null_values = [value for value in values if value is not None]
    is_match = column.isin(non_null_values) if non_null_values else lit(False)
    return (
        (column.isNull() | is_match)
        if None in values
        else (column.isNotNull() & is_match)
    )


def join_parent(
    child_df: DataFrame,
    parent_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: Sequence[str] = (),
    keys_like: DataFrame | None = None,
    sparse: bool = False,
) -> DataFrame:
    """Join child rows to a parent with one or a few rows per ``key`` (inner, left or semi join).

    The parent is broadcast if it is small enough. Otherwise both sides are shuffled, with hot keys
    salted and their parent rows replicated for each salt. The salt is a hash of the input
    partition ID, which separates even identical rows, and the ``spread_by`` columns. Unlike a
    random salt, it is deterministic across task retries.

    Hot key detection requires an extra scan of ``child_df``; if that is expensive, pass its source
    table as ``keys_like``. Set ``sparse`` if few parent rows are referenced: additional scans then
    build a filter that drops most unreferenced parent rows before the shuffle.
    """
    if how not in ("inner", "left", "left_semi"):
        raise ValueError(f"cannot repeat parent rows in a {how} join")
    if fits_broadcast(parent_df):
        return child_df.join(broadcast(parent_df), key, how)

    key_source_df = child_df if keys_like is None else keys_like
    if sparse:
        parent_df = prefilter_parent(parent_df, key_source_df, key)
    hot_keys = find_hot_keys(key_source_df, key)
    if not hot_keys:
        return child_df.join(parent_df, key, how)
    num_salts = salt_count(child_df)
    is_hot = null_safe_isin(key, hot_keys)
    salt = pmod(xxhash64(spark_partition_id(), *spread_by), lit(num_salts)).cast("int")
    salted_df = child_df.withColumn("_salt", when(is_hot, salt).otherwise(0))
    replicated_df = parent_df.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")
