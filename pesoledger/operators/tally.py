"""Exact row counts and distinct counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    lit,
    shiftright,
)
from pyspark.sql.types import IntegralType


def compute_partial_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Return partial counts that sum to the row count (``rows``) and distinct count (``values``).

    Each group also has the first column's minimum (``least``) and maximum (``greatest``). Nulls
    compare equal and are counted separately from other values, with a null ``least``.

    A single integer column is counted using bitmaps of 64 consecutive values, so sequential IDs
    shuffle only 1/64 of the rows.
    """
    first_col = col(columns[0])
    row_count = count("*").alias("rows")
    if len(columns) > 1 or not isinstance(df.schema[columns[0]].dataType, IntegralType):
        return df.groupBy(*columns).agg(
            row_count,
            lit(1).alias("values"),
            first_col.alias("least"),
            first_col.alias("greatest"),
        )
    bitmask = call_function(
        "shiftleft", lit(1).cast("long"), first_col.bitwiseAND(63).cast("int")
    )
    return df.groupBy(shiftright(first_col, 6)).agg(
        row_count,
        coalesce(bit_count(bit_or(bitmask)), lit(1)).alias("values"),
        F.min(first_col).alias("least"),
        F.max(first_col).alias("greatest"),
    )
