"""Tiling for pairwise comparisons within groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from pesoledger.operators.skew import join_parent, shuffle_partitions
from pesoledger.sources.scratch import materialise


def group_into_tiles(
    df: DataFrame, group_col: str, hash_cols: Sequence[str], max_rows: int
) -> GroupedData:
    """Regroup rows into bounded-size tiles so that every pair of rows in a group shares a tile.

    Groups larger than ``max_rows`` are split into buckets by hashing ``hash_cols``, with one tile
    per bucket and one per pair of buckets. Each row's bucket is added as the ``piece`` column.
    To process each pair once, only compare rows from different buckets in a two-bucket tile.
    """
    bucket_counts_df = df.groupBy(group_col).agg(
        ceil(count("*") / max_rows).alias("_pieces")
    )
    oversized_groups_df = materialise(bucket_counts_df.filter(col("_pieces") > 1))
    n_buckets = coalesce("_pieces", lit(1))
    replicated_df = join_parent(
        df, oversized_groups_df, group_col, "left", spread_by=hash_cols
    ).select(
        *df.columns,
        pmod(xxhash64(*hash_cols), n_buckets).alias("piece"),
        explode(sequence(lit(0), n_buckets - 1)).alias("_other"),
    )
    tiles_df = replicated_df.withColumns(
        {
            "low_piece": least("piece", "_other"),
            "high_piece": greatest("piece", "_other"),
        }
    ).drop("_other")
    # Tiles are small but compute-heavy, so Spark must not coalesce their partitions.
    tile_key = (group_col, "low_piece", "high_piece")
    return tiles_df.repartition(shuffle_partitions(df), *tile_key).groupBy(*tile_key)
