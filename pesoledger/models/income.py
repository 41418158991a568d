"""Fit customer income brackets with one-dimensional k-means.

In one dimension the optimal clusters are intervals, so they can be found exactly on a histogram.
Spark aggregates the incomes into a few hundred bins, and the optimal split points are chosen from
the bin edges. If the bins are too coarse at a bracket boundary, they are split and the fit repeats.
"""

from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate, pairwise
from math import floor
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_element_at

from pesoledger.functions.money import bracket_number
from pesoledger.reports.customers import INCOME_LIMITS
from pesoledger.sources.extracts import read_extract
from pesoledger.sources.scratch import materialise
from pesoledger.sources.warehouse import Warehouse

CELLS = 400

# The fit has converged when at most this fraction of customers may be closer to another centroid.
TOLERANCE = Fraction(5, 1000)


class HistogramBin(NamedTuple):
    """Summary statistics for the customers in an income range. Amounts are in cents."""

    customers: int
    total: int
    lowest: int
    highest: int

    @property
    def centre(self) -> Fraction:
        return Fraction(self.total, self.customers)


def income_brackets_fitted(
    spark: SparkSession,
    data_dir: str,
    *,
    brackets: int = 4,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Fit and store income brackets, then assign one to every customer with a non-null income."""
    warehouse = warehouse or Warehouse.scratch(spark)
    customers_df = read_extract(spark, data_dir, "cliente").filter(
        col("renta").isNotNull()
    )
    model_df = warehouse.rebuild("income_limits", fit_brackets(customers_df, brackets))
    return assign_brackets(customers_df.select("numrun", "renta"), model_df)


def fit_brackets(customers_df: DataFrame, brackets: int) -> DataFrame:
    """Return one row per fitted ``bracket``, with ``upper_limit``, ``centre`` and ``customers``.

    The candidate split points include the fixed ``INCOME_LIMITS``, so a four-bracket fit is never
    worse than the fixed brackets.
    """
    if not 1 <= brackets <= CELLS:
        raise ValueError(f"brackets must be from 1 to {CELLS}, got {brackets}")
    incomes_df = materialise(
        customers_df.groupBy("renta").agg(count("*").alias("customers"))
    )
    limits = [Decimal(cents).scaleb(-2) for cents in _fit_limits(incomes_df, brackets)]
    total_income = F.sum(col("renta") * col("customers")).cast("double")
    return incomes_df.groupBy(bracket_number("renta", limits).alias("bracket")).agg(
        F.max("renta").alias("upper_limit"),
        (total_income / F.sum("customers")).alias("centre"),
        F.sum("customers").alias("customers"),
    )


def assign_brackets(df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add ``bracket`` and ``centre``. Incomes above the highest limit go in the top bracket."""
    model_rows = sorted(model_df.select("bracket", "upper_limit", "centre").collect())
    bracket = bracket_number("renta", [row["upper_limit"] for row in model_rows[:-1]])
    centroids = lit([row["centre"] for row in model_rows]).cast("array<double>")
    return df.withColumns(
        {"bracket": bracket, "centre": try_element_at(centroids, bracket)}
    )


def _fit_limits(incomes_df: DataFrame, brackets: int) -> list[int]:
    """Return the maximum income, in cents, of every bracket except the last."""
    incomes_df = incomes_df.withColumn("cents", (col("renta") * 100).cast("long"))
    probabilities = [step / CELLS for step in range(1, CELLS)]
    edges = {*incomes_df.approxQuantile("cents", probabilities, 0.25 / CELLS)}
    edges |= {limit * 100 for limit in INCOME_LIMITS}
    while True:
        segments = _find_optimal_segments(_histogram(incomes_df, edges), brackets)
        merged_bins = [_merge_bins(segment) for segment in segments]
        midpoints = [
            (left.centre + right.centre) / 2 for left, right in pairwise(merged_bins)
        ]
        new_edges = edges | {floor(midpoint) for midpoint in midpoints}
        threshold = TOLERANCE * sum(bracket.customers for bracket in merged_bins)
        if (
            new_edges == edges
            or _count_possibly_misassigned(segments, midpoints) <= threshold
        ):
            return [bracket.highest for bracket in merged_bins[:-1]]
        edges = new_edges


def _histogram(incomes_df: DataFrame, edges: set[float]) -> list[HistogramBin]:
    """Return the non-empty bins in ascending order. Each edge is an inclusive upper bound."""
    splits = [float("-inf"), *sorted({edge + 0.5 for edge in edges}), float("inf")]
    bins_df = (
        Bucketizer(splits=splits, inputCol="cents", outputCol="cell")
        .transform(incomes_df)
        .groupBy("cell")
        .agg(
            F.sum("customers"),
            F.sum(col("cents").cast("decimal(19,0)") * col("customers")),
            F.min("cents"),
            F.max("cents"),
        )
    )
    return [HistogramBin(*map(int, stats)) for _, *stats in sorted(bins_df.collect())]


def _find_optimal_segments(
    bins: Sequence[HistogramBin], k: int
) -> list[Sequence[HistogramBin]]:
    """Split the bins into ``min(k, len(bins))`` contiguous segments, minimising squared error.

    This is equivalent to maximising the sum of total^2 / customers. Scores are scaled integers
    because, at float precision, one extreme income would mask the differences among the others.
    """
    cum_counts = [0, *accumulate(b.customers for b in bins)]
    cum_sums = [0, *accumulate(b.total for b in bins)]

    def score_segment(start: int, end: int) -> int:
        return ((cum_sums[end] - cum_sums[start]) ** 2 << 32) // (
            cum_counts[end] - cum_counts[start]
        )

    best = {0: (0, [0])}
    for _ in range(min(k, len(bins))):
        next_best = {}
        for end in range(min(best) + 1, len(bins) + 1):
            score, start = max(
                (best[i][0] + score_segment(i, end), i) for i in best if i < end
            )
            next_best[end] = (score, [*best[start][1], end])
        best = next_best
    return [bins[start:end] for start, end in pairwise(best[len(bins)][1])]


def _merge_bins(bins: Sequence[HistogramBin]) -> HistogramBin:
    customer_count = sum(b.customers for b in bins)
    total = sum(b.total for b in bins)
    return HistogramBin(customer_count, total, bins[0].lowest, bins[-1].highest)


def _count_possibly_misassigned(
    segments: Sequence[Sequence[HistogramBin]], midpoints: Sequence[Fraction]
) -> int:
    """Count the customers in bins that extend past the midpoint between adjacent centroids."""
    return sum(
        sum(b.customers for b in left if b.highest > midpoint)
        + sum(b.customers for b in right if b.lowest < midpoint)
        for (left, right), midpoint in zip(pairwise(segments), midpoints, strict=True)
    )
