"""Assign consecutive row numbers without moving a table or a large group to a single partition.

Rows are range-partitioned by the sort order and numbered within each partition. Only the partition
sizes, about one row per task, are collected to the driver to compute the starting offsets.
"""

import json
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from pesoledger.operators.skew import find_hot_keys, null_safe_isin
from pesoledger.operators.sorting import sort_with_salt
from pesoledger.sources.scratch import checkpoint_rows

_OFFSETS_TYPE = "array<struct<_task: int, _first: long, _last: long, _shift: long>>"


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers as ``output_col``, beginning at ``start``.

    The result is sorted by ``order_by``. It is deterministic as long as tied rows are identical.
    """
    return _number_with_partition_offsets(df, [], order_by, output_col, start)


def add_row_numbers_by_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add row numbers as ``output_col``, ordered by ``order_by`` and starting at 1 in each group.

    Regular groups use a window function. Hot keys, which a window would send to a single task, are
    numbered with partition offsets instead. Either way, each row is shuffled once.
    """
    row_number = (
        F.row_number()
        .over(Window.partitionBy(group_col).orderBy(*order_by))
        .cast("long")
    )
    hot_keys = find_hot_keys(df, group_col)
    if not hot_keys:
        return df.withColumn(output_col, row_number)
    is_hot = null_safe_isin(group_col, hot_keys)
    hot_df = _number_with_partition_offsets(
        df.filter(is_hot), [group_col], order_by, output_col, 1
    )
    return df.filter(~is_hot).withColumn(output_col, row_number).unionByName(hot_df)


def _number_with_partition_offsets(
    df: DataFrame,
    group_cols: list[str],
    order_by: Sequence[Column],
    output_col: str,
    start: int,
) -> DataFrame:
    # Range partition bounds are sampled, so checkpoint the sorted rows before reading them twice.
    indexed_df = checkpoint_rows(
        sort_with_salt(df, *group_cols, *order_by)
    ).withColumns(
        {"_task": spark_partition_id(), "_place": monotonically_increasing_id()}
    )
    bounds_df = indexed_df.groupBy("_task", *group_cols).agg(
        F.min("_place").alias("_first"), F.max("_place").alias("_last")
    )

    group_counts, offsets = Counter(), []
    for partition_id, *group, first, last in sorted(
        bounds_df.collect(), key=lambda row: row["_first"]
    ):
        offset = start + group_counts[tuple(group)] - first
        offsets.append(
            {"_task": partition_id, "_first": first, "_last": last, "_shift": offset}
        )
        group_counts[tuple(group)] += last - first + 1

    offsets_array = from_json(lit(json.dumps(offsets)), _OFFSETS_TYPE)
    offsets_df = df.sparkSession.range(0, 1, numPartitions=1).select(
        inline(offsets_array)
    )
    return (
        indexed_df.join(broadcast(offsets_df), "_task")
        .filter(col("_place").between(col("_first"), col("_last")))
        .select(*df.columns, (col("_place") + col("_shift")).alias(output_col))
    )
