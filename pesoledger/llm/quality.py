"""A semi-supervised document quality classifier based on co-training (Blum and Mitchell, 1998).

One classifier uses only document content, the other only page metadata. In each round, both score
every unlabelled document, and each is refitted with the other's high-confidence pseudo-labels. Both
are calibrated on true labels only, so a weak view is rarely confident, and training stops early at
the first round that worsens the loss on the true labels. A final logistic model combines the two
calibrated log-odds.

Each view target-encodes its sparse features, such as words or hosts. The sum of the resulting
weights is passed to a logistic regression along with the view's dense features.
"""

import dataclasses
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, tanh, when, xxhash64
from pyspark.sql.types import StructType

from pesoledger.llm.fitting import LogisticFit, bounded_sample, smooth_labels
from pesoledger.llm.quality_views import (
    FEATURES_SCHEMA,
    content_features,
    metadata_features,
)
from pesoledger.llm.workers import apply_text_udf
from pesoledger.operators.skew import join_parent
from pesoledger.sources.files import HadoopFileSystem
from pesoledger.sources.scratch import materialise

VIEWS = ("content", "metadata")

# Pseudo-count of examples at the prior rate, which shrinks sparse feature weights towards zero.
SMOOTHING = 2.0

# Examples are target-encoded out of fold to estimate how reliable the sparse weights are.
FOLDS = 5

# Maximum increase in mean log-loss on the true labels that pseudo-labels may cause.
TOLERATED_LOSS = 0.01


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings.

    Training samples at most ``max_labels`` labelled documents and runs up to ``exchanges`` rounds.
    Each round adds at most ``max_pseudo_labels``, sampled from all documents for which a view's
    calibrated probability reaches ``confidence``. ``metadata`` lists the page metadata columns.
    """

    metadata: tuple[str, ...] = ("source", "lang")
    max_labels: int = 10_000
    exchanges: int = 3
    max_pseudo_labels: int = 2_000
    confidence: float = 0.97


@dataclass(frozen=True)
class ViewClassifier:
    """A single-view classifier that outputs calibrated log-odds.

    ``weights`` holds the dense feature weights, ``sparse`` is sorted in ascending order, and
    ``pseudo_labels`` is the number of pseudo-labels used in training.
    """

    weights: list[float]
    sparse: list[int]
    sparse_weights: list[float]
    bias: float
    pseudo_labels: int

    def logits(self, features: pa.Array) -> pa.Array:
        dense, row_ids, hashes = _unpack_features(features)
        vocabulary, weights = self._lookup
        sparse_sums = np.bincount(
            row_ids, weights[vocabulary.get_indexer(hashes)], len(features)
        )
        return pa.array(
            sparse_sums + dense[:, : len(self.weights)] @ self.weights + self.bias
        )

    @cached_property
    def _lookup(self) -> tuple[pd.Index, np.ndarray]:
        # Unknown features get index -1, which selects the trailing zero weight.
        return pd.Index(self.sparse, np.int32), np.array([*self.sparse_weights, 0.0])


@dataclass(frozen=True)
class QualityModel:
    """An ensemble of the content and metadata classifiers.

    ``blend`` holds the weight of each view's log-odds, followed by the intercept. ``loss`` is the
    mean leave-one-out log-loss on the labelled documents.
    """

    metadata_fields: list[str]
    content: ViewClassifier
    metadata: ViewClassifier
    blend: list[float]
    loss: float

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        training: CoTrainingConfig = CoTrainingConfig(),
    ) -> Self:
        """Train on ``labels``, whose ``label`` column is 1 for a good ``doc_id``, 0 for a bad one.

        Documents with null, missing or conflicting labels are treated as unlabelled, and duplicate
        rows count once. With no labels at all, every text scores 0.5.
        """
        spark = docs.sparkSession
        features = docs.select(
            "doc_id",
            xxhash64("doc_id", "text").alias("key"),
            apply_text_udf(spark, content_features, FEATURES_SCHEMA).alias("content"),
            metadata_features(training.metadata).alias("metadata"),
        )
        is_good = col(label).cast("boolean")
        consensus = when(F.min(is_good) == F.max(is_good), F.min(is_good))
        doc_labels = labels.groupBy("doc_id").agg(consensus.alias("good"))
        pool = materialise(
            join_parent(features, doc_labels, "doc_id", "left").drop("doc_id")
        )

        labelled = pool.where(col("good").isNotNull())
        labelled_sample = bounded_sample(
            labelled, col("key"), training.max_labels
        ).toArrow()
        pseudo_labelled = {view: labelled_sample.slice(0, 0) for view in VIEWS}
        model = baseline = cls._fit(training.metadata, labelled_sample, pseudo_labelled)
        for iteration in range(training.exchanges):
            candidates = model._confident(
                pool.where(col("good").isNull()), training.confidence
            )
            # Resampling with a higher limit keeps earlier examples whose teacher is still confident.
            limit = (iteration + 1) * training.max_pseudo_labels
            sampled = bounded_sample(
                candidates, xxhash64("key", "pupil"), limit
            ).toArrow()
            pseudo_labelled = {
                view: sampled.filter(pc.field("pupil") == view) for view in VIEWS
            }
            refitted = cls._fit(training.metadata, labelled_sample, pseudo_labelled)
            if refitted.loss > baseline.loss + TOLERATED_LOSS:
                break
            model = refitted
        return model

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        HadoopFileSystem(spark, path).create_json(path, dataclasses.asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        params = HadoopFileSystem(spark, path).read_json(path)
        return cls(**params | {view: ViewClassifier(**params[view]) for view in VIEWS})

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``content_score``, ``metadata_score``, the combined ``score``, and ``keep``.

        Scores are probabilities of good quality. Null or whitespace-only text gets a ``score`` of
        0, and ``keep`` is true if the score is at least ``threshold``. Existing columns with any of
        these four names are replaced.
        """
        scores = self._scores(docs.sparkSession)
        return docs.withColumns(scores).withColumn("keep", col("score") >= threshold)

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to the rows that score at least ``threshold``, without adding columns."""
        return docs.where(self._scores(docs.sparkSession)["score"] >= threshold)

    @classmethod
    def _fit(
        cls,
        fields: tuple[str, ...],
        labelled: pa.Table,
        pseudo_labelled: dict[str, pa.Table],
    ) -> Self:
        content, content_logits = _fit_view(
            "content", labelled, pseudo_labelled["content"]
        )
        metadata, metadata_logits = _fit_view(
            "metadata", labelled, pseudo_labelled["metadata"]
        )
        blend = _fit_calibration(labelled, content_logits, metadata_logits)
        logits = blend[0] * content_logits + blend[1] * metadata_logits + blend[2]
        losses = np.logaddexp(0, np.where(labelled["good"].to_numpy(), -logits, logits))
        loss = float(losses.sum()) / max(len(labelled), 1)
        return cls(list(fields), content, metadata, blend.tolist(), loss)

    def _scores(self, spark: SparkSession) -> dict[str, Column]:
        model = spark.sparkContext.broadcast(self)

        def content_logits(texts: pa.Array) -> pa.Array:
            return model.value.content.logits(content_features(texts))

        def metadata_logits(features: pa.Array) -> pa.Array:
            return model.value.metadata.logits(features)

        content = apply_text_udf(spark, content_logits, "double")
        metadata = arrow_udf(metadata_logits, "double")(
            metadata_features(self.metadata_fields)
        )
        combined = self.blend[0] * content + self.blend[1] * metadata + self.blend[2]
        return {
            "content_score": _sigmoid(content),
            "metadata_score": _sigmoid(metadata),
            "score": when(col("text").rlike(r"\S"), _sigmoid(combined)).otherwise(0.0),
        }

    def _confident(self, unlabelled: DataFrame, confidence: float) -> DataFrame:
        """Return each view's high-confidence pseudo-labels, with the other view as ``pupil``."""
        model = unlabelled.sparkSession.sparkContext.broadcast(self)
        min_logit = math.log(confidence / (1 - confidence))

        def assign_pseudo_labels(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for teacher, student in zip(VIEWS, reversed(VIEWS)):
                    logits = getattr(model.value, teacher).logits(batch[teacher])
                    predictions = batch.append_column("good", pc.greater(logits, 0))
                    confident = predictions.filter(
                        pc.greater_equal(pc.abs(logits), min_logit)
                    )
                    yield confident.append_column(
                        "pupil", pa.repeat(student, len(confident))
                    )

        features = unlabelled.select("key", *VIEWS)
        new_fields = StructType.fromDDL("good boolean, pupil string")
        return features.mapInArrow(
            assign_pseudo_labels, StructType([*features.schema, *new_fields])
        )


def _sigmoid(logit: Column) -> Column:
    return 0.5 + 0.5 * tanh(0.5 * logit)


def _unpack_features(features: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the dense feature matrix, and the row index and hash of each sparse feature."""
    dense, sparse = features.flatten()
    values = dense.flatten().to_numpy()
    matrix = values.reshape(len(dense), len(values) // max(len(dense), 1))
    return matrix, sparse.value_parent_indices().to_numpy(), sparse.flatten().to_numpy()


def _fit_view(
    view: str, labelled: pa.Table, pseudo_labelled: pa.Table
) -> tuple[ViewClassifier, np.ndarray]:
    """Return a calibrated classifier and its leave-one-out log-odds on the labelled examples."""
    features, labels, keys = (
        pa.chunked_array(
            [*labelled[name].chunks, *pseudo_labelled[name].chunks], labelled[name].type
        )
        for name in (view, "good", "key")
    )
    dense, row_ids, hashes = _unpack_features(features.combine_chunks())
    labels, folds = labels.to_numpy().astype(float), keys.to_numpy() % FOLDS
    sparse, feature_ids = np.unique(hashes, return_inverse=True)

    def log_odds_ratios(train_mask: np.ndarray) -> np.ndarray:
        """Compute each sparse feature's log-odds relative to the prior on the selected examples."""
        prior = (labels[train_mask].sum() + 1) / (train_mask.sum() + 2)
        counts = np.bincount(feature_ids, train_mask[row_ids], len(sparse))
        positive_counts = np.bincount(
            feature_ids, (labels * train_mask)[row_ids], len(sparse)
        )
        positive_rate = (positive_counts + SMOOTHING * prior) / (counts + SMOOTHING)
        return np.log(positive_rate / (1 - positive_rate) * (1 - prior) / prior)

    out_of_fold_sums = sum(
        np.bincount(row_ids, log_odds_ratios(folds != fold)[feature_ids], len(labels))
        * (folds == fold)
        for fold in range(FOLDS)
    )
    for sparse_sums in (out_of_fold_sums, 0 * out_of_fold_sums):
        fit = LogisticFit.of(
            np.column_stack([dense, sparse_sums, np.ones(len(labels))]), labels, 0.01
        )
        if fit.weights[-2] >= 0:
            break
    loo_logits = fit.left_out[: len(labelled)]
    slope, intercept = _fit_calibration(labelled, loo_logits)
    *weights, sparse_coef, bias = (slope * fit.weights).tolist()
    sparse_weights = (
        sparse_coef * log_odds_ratios(np.ones(len(labels), bool))
    ).tolist()
    classifier = ViewClassifier(
        weights,
        sparse.tolist(),
        sparse_weights,
        bias + float(intercept),
        len(pseudo_labelled),
    )
    return classifier, slope * loo_logits + intercept


def _fit_calibration(labelled: pa.Table, *logits: np.ndarray) -> np.ndarray:
    """Regress the true labels on ``logits`` and return the weights, followed by the intercept.

    Leave-one-out biases each example's logit away from its label. For an uninformative view, this
    shows up as a spurious negative correlation, so inputs with a negative weight are zeroed out.
    """
    features = np.column_stack([*logits, np.ones(len(labelled))])
    targets = smooth_labels(labelled["good"].to_numpy())
    while True:
        weights = LogisticFit.of(features, targets, 0.01).weights
        if not len(negative := np.flatnonzero(weights[:-1] < 0)):
            return weights
        features[:, negative] = 0
