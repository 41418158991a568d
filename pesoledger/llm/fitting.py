"""Bounded deterministic sampling, and small logistic regression models fitted on the samples."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, col, shiftrightunsigned

_NEWTON_STEPS = 50


def is_sampled(hash_col: Column, fraction: Column | float) -> Column:
    """Return a deterministic predicate that selects about ``fraction`` of ``hash_col`` values."""
    return shiftrightunsigned(hash_col, 11) / float(2**53) < fraction


def bounded_sample(
    df: DataFrame, hash_col: Column, limit: int, distinct_count: int | None = None
) -> DataFrame:
    """Sample at most ``limit`` rows, deduplicated and ordered by ``hash_col``.

    The sample is independent of partitioning and duplicate rows, and little more than the sample
    itself is shuffled. Pass ``distinct_count`` if the approximate number of distinct hashes is known.
    """
    if distinct_count is None:
        distinct_count = df.agg(approx_count_distinct(hash_col)).first()[0]
    fraction = 1.25 * limit / max(distinct_count, 1)
    sampled_df = df.withColumn("_draw", hash_col).filter(
        is_sampled(col("_draw"), fraction)
    )
    return (
        sampled_df.dropDuplicates(["_draw"]).orderBy("_draw").limit(limit).drop("_draw")
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def smooth_labels(labels: np.ndarray) -> np.ndarray:
    """Apply Platt's label smoothing to binary labels to avoid overconfidence on small samples."""
    n_positive = np.count_nonzero(labels)
    return np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )


@dataclass(frozen=True)
class LogisticFit:
    """Ridge logistic regression without an intercept, solved by Newton's method.

    ``left_out`` holds the approximate leave-one-out logit of each example, for use in calibration.
    """

    weights: np.ndarray
    left_out: np.ndarray

    @classmethod
    def of(
        cls, features: np.ndarray, targets: np.ndarray, ridge: float | np.ndarray
    ) -> Self:
        ridge = np.broadcast_to(ridge, features.shape[1])

        def compute_loss(weights: np.ndarray) -> float:
            logits = features @ weights
            return (
                np.sum(np.logaddexp(0, logits) - targets * logits)
                + ridge @ weights**2 / 2
            )

        weights = np.zeros(features.shape[1])
        for _ in range(_NEWTON_STEPS):
            probs = sigmoid(features @ weights)
            variance = probs * (1 - probs)
            weighted_features = features * np.sqrt(variance)[:, None]
            inverse_hessian = _invert_matrix(
                weighted_features.T @ weighted_features + np.diag(ridge)
            )
            gradient = features.T @ (probs - targets) + ridge * weights
            step = inverse_hessian @ gradient
            current_loss = compute_loss(weights)
            if gradient @ step < 1e-4:
                break
            while compute_loss(weights - step) > current_loss:
                step /= 2
            weights = weights - step
        leverage = np.einsum("ij,ij->i", features @ inverse_hessian, features)
        loo_correction = leverage * (targets - probs) / (1 - leverage * variance)
        return cls(weights, features @ weights - loo_correction)


def _invert_matrix(matrix: np.ndarray) -> np.ndarray:
    """Invert a small positive definite matrix using the sweep operator.

    Avoids LAPACK, whose threads spin-wait on each other and can take minutes on a busy machine.
    """
    swept = matrix.copy()
    for i in range(len(swept)):
        pivot, column = swept[i, i], swept[i].copy()
        swept -= np.multiply.outer(column, column / pivot)
        swept[i] = swept[:, i] = column / pivot
        swept[i, i] = -1 / pivot
    return -swept
