"""Helpers for child records that an extract nests in an array column of the parent row."""

from pyspark.sql import Column
from pyspark.sql.functions import array_compact, array_size, coalesce, lit

from pesoledger.functions import ColumnOrName


def count_non_null(array_col: ColumnOrName) -> Column:
    """Count non-null elements, including duplicates; return 0 for a null array."""
    return coalesce(array_size(array_compact(array_col)), lit(0)).cast("long")
