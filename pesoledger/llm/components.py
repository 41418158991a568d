"""Connected components of a graph of any size and shape.

The distributed algorithm alternates large-star and small-star steps (Kiveris et al., 2014). It
converges in a logarithmic number of iterations in practice, never increases the edge count, and
never collects a node's adjacency list.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from pesoledger.operators.skew import join_parent
from pesoledger.sources.scratch import materialise


class UnionFind:
    """Task-local union-find over nodes 0 to ``size - 1``, so a task emits one edge per node."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[disjoint]]
            right = self.roots[right[disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def link_flagged(
        self, rows: np.ndarray, columns: np.ndarray, adjacency: np.ndarray
    ) -> None:
        """Union the nodes connected in a boolean adjacency matrix without listing every edge."""
        while (
            adjacency := adjacency & (self.roots[rows, None] != self.roots[columns])
        ).any():
            row_mask = adjacency.any(axis=1)
            column_mask = adjacency.any(axis=0)
            self.link(rows[row_mask], columns[adjacency.argmax(axis=1)[row_mask]])
            self.link(rows[adjacency.argmax(axis=0)[column_mask]], columns[column_mask])


def with_component_id(df: DataFrame, edges: DataFrame, id_col: str) -> DataFrame:
    """Add ``component_id``, the minimum ``id_col`` in each row's connected component.

    Each row belongs to a ``node``, which multiple rows may share. ``edges`` connects ``node`` to
    ``other``. The component id is null if every id in the component is null.
    """
    nodes = df.groupBy("node").agg(
        F.min(id_col).alias("first"), count("*").alias("size")
    )
    node_roots = materialise(
        nodes.join(roots(edges), "node", "left")
        .filter(col("root").isNotNull() | (col("size") > 1))
        .select("node", "first", coalesce("root", "node").alias("root"))
    )
    min_ids = node_roots.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = join_parent(node_roots, min_ids, "root", spread_by=["node"]).select(
        "node", "component_id"
    )
    labelled_df = join_parent(
        df, materialise(labels), "node", "left", spread_by=[id_col]
    )
    return labelled_df.withColumn("component_id", coalesce("component_id", id_col))


def roots(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` connected to another to its ``root``, the minimum node in its component."""
    oriented_edges = input_edges.filter(col("node") != col("other")).select(
        greatest("node", "other").alias("high"), least("node", "other").alias("low")
    )
    edges = materialise(oriented_edges.distinct())
    while not _is_star_forest(edges):
        edges = materialise(_small_star(materialise(_large_star(edges))))
    leaves = edges.select(col("high").alias("node"), col("low").alias("root"))
    return leaves.union(edges.select("low").distinct().select("low", "low"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = join_parent(edges, min_neighbours, "low", "left", spread_by=["high"])
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_parent(edges, _min_neighbours(edges), "high", spread_by=["low"])
    endpoint = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(endpoint.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    ends = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = ends.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("size")
    )
    return nodes.filter((col("is_high") == 1) & (col("size") > 1)).count() == 0
