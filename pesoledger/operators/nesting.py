"""Nest the rows of a child table in an array column on their parent."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    size,
    sort_array,
    struct,
)

from pesoledger.operators.skew import join_parent


@dataclass(frozen=True)
class ChildRelation:
    """Child ``rows`` that reference ``parents`` by ``key``, which must be unique in ``parents``.

    A child is nested as its only non-key column, or as a struct if it has several.
    """

    rows: DataFrame
    parents: DataFrame
    key: str

    def orphans(self) -> DataFrame:
        """Return the full child rows whose key is null or has no matching parent."""
        return self._placed.filter(col("_has_parent").isNull()).select(
            *self.rows.columns
        )

    def sizes(self) -> DataFrame:
        """Return the child ``count`` for each parent with at least one child."""
        return (
            self.rows.groupBy(self.key)
            .count()
            .join(self.parents, self.key, "left_semi")
        )

    def nested_in(self, parent_df: DataFrame, name: str) -> DataFrame:
        """Add a sorted array of children to each parent, preserving nulls and duplicates.

        Orphans are filtered out first, so a heavily skewed placeholder key is never collected.
        """
        fields = [column for column in self.rows.columns if column != self.key]
        records = sort_array(collect_list(struct(*fields)))
        elements = records if len(fields) > 1 else records[fields[0]]
        arrays_df = (
            self._placed.filter("_has_parent")
            .groupBy(self.key)
            .agg(elements.alias(name))
        )
        empty_array = array().cast(arrays_df.schema[name].dataType)
        return parent_df.join(arrays_df, self.key, "left").withColumn(
            name, coalesce(name, empty_array)
        )

    @cached_property
    def _placed(self) -> DataFrame:
        parent_keys_df = self.parents.select(self.key, lit(True).alias("_has_parent"))
        return join_parent(
            self.rows, parent_keys_df, self.key, "left", spread_by=self.rows.columns
        )


def count_distinct_sorted(array_col: str) -> Column:
    """Count the distinct elements in a sorted array, treating null as a value."""
    elements = col(array_col)
    distinct_elements = F.filter(
        elements, lambda x, i: (i == 0) | ~x.eqNullSafe(get(elements, i - 1))
    )
    return size(distinct_elements).cast("long")
