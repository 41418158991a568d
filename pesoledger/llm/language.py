"""Language identification with error-correcting output codes.

Each language has a codeword, and each codeword bit has a binary classifier: a naive Bayes ratio of
hashed byte n-grams between the bit's positive and negative languages, scaled to log-odds. Decoding
is loss-weighted (Escalera, Pujol and Radeva, 2010): a text's distance from a codeword is the
logistic loss of each bit, weighted by the reliability of that bit's classifier for that language.
The nearest codeword gives the prediction, which is ambiguous if the runner-up is almost as close.
"""

import dataclasses
import io
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, map_from_arrays, xxhash64

from pesoledger.llm.fitting import LogisticFit, is_sampled, smooth_labels
from pesoledger.llm.texts import (
    NON_LETTER_SPLIT_TABLE,
    Words,
    byte_ngrams,
    iter_slices,
    segment_sums,
)
from pesoledger.llm.workers import apply_text_udf, prepare_workers, sanitize_text
from pesoledger.sources.files import HadoopFileSystem

UNDETERMINED = "und"

GRAM_LENGTHS = (2, 3, 4)
FEATURE_BITS = 18

# Use the exhaustive code (one bit per binary split) for up to this many languages.
EXHAUSTIVE_LANGUAGES = 6

# A text of this many bytes gets half the log-odds of a long text with the same n-gram distribution.
HALF_EVIDENCE_BYTES = 16

_PREDICTION_SCHEMA = "lang_pred string, score double, ambiguous boolean"


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification model.

    ``codewords`` (values 1 and -1) and ``reliability`` have shape (languages, bits);
    ``weights`` has shape (bits, features).
    """

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    @classmethod
    def train(
        cls, docs: DataFrame, calibration_texts: int = 1000, max_languages: int = 256
    ) -> Self:
        """Train on the ``text`` of every row with a non-null ``lang``, including duplicates.

        N-grams are counted over all labelled rows. The classifiers' scales and reliabilities are
        then fitted on at most ``calibration_texts`` distinct texts per language.

        Training uses about 2 MB per language in each task and on the driver. Raises ``ValueError``
        if there are more than ``max_languages``, so a corrupt ``lang`` column cannot exhaust memory.
        """
        labelled_df = docs.filter(col("lang").isNotNull()).select(
            "lang", sanitize_text().alias("text")
        )
        doc_counts = dict(
            labelled_df.groupBy("lang").count().limit(max_languages + 1).collect()
        )
        if len(doc_counts) > max_languages:
            raise ValueError(
                f"lang has more values than max_languages, {max_languages}"
            )
        languages = sorted(doc_counts)
        codewords = build_codewords(len(languages))
        if len(languages) < 2:
            return cls(
                languages, codewords, np.zeros((0, 0), np.float32), np.abs(codewords)
            )
        weights = _log_ratios(_feature_frequencies(labelled_df, languages), codewords)
        uncalibrated = cls(languages, codewords, weights, np.abs(codewords))
        return uncalibrated._calibrated(
            uncalibrated._sampled_margins(labelled_df, doc_counts, calibration_texts)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new file in compressed NumPy format."""
        buffer = io.BytesIO()
        np.savez_compressed(buffer, **vars(self))
        HadoopFileSystem(spark, path).create_bytes(path, buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        arrays = dict(
            np.load(io.BytesIO(HadoopFileSystem(spark, path).read_bytes(path)))
        )
        return cls(arrays.pop("languages").tolist(), **arrays)

    def identify(self, docs: DataFrame, min_odds: float = 2.0) -> DataFrame:
        """Add ``lang_pred``, its probability ``score``, and an ``ambiguous`` flag to every row.

        A prediction is ambiguous unless it is at least ``min_odds`` times as likely as any other
        language; ties are broken alphabetically. If the text has no letters or the model has no
        languages, the result is ``und`` with a score of 0, flagged as ambiguous. Only the ``text``
        column is read. Existing columns with any of the three output names are overwritten.
        """
        prediction = self._prediction(docs.sparkSession, min_odds)
        return docs.withColumns(
            {name: prediction[name] for name in ("lang_pred", "score", "ambiguous")}
        )

    def keep_identified(self, docs: DataFrame, min_odds: float = 2.0) -> DataFrame:
        """Drop rows that ``identify`` flags as ambiguous, leaving other rows unchanged."""
        return docs.filter(~self._prediction(docs.sparkSession, min_odds)["ambiguous"])

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Compute the margin of each bit's classifier, with one row per text."""
        totals = np.zeros((len(self.weights), len(texts)))
        ngrams, offsets = _extract_ngrams(texts)
        for features in _hash_features(ngrams):
            for total, weights in zip(totals, self.weights):
                total += segment_sums(weights.take(features), offsets)
        return (totals / (np.diff(offsets) + HALF_EVIDENCE_BYTES)).T

    def distances(self, margins: np.ndarray) -> np.ndarray:
        """Compute the loss-weighted distance from each row of margins to each language's codeword."""
        return sum(
            np.logaddexp(0, -bit * margins)
            @ (self.reliability * (self.codewords == bit)).T
            for bit in (1, -1)
        )

    def _prediction(self, spark: SparkSession, min_odds: float) -> Column:
        broadcast_model = spark.sparkContext.broadcast(self)
        return apply_text_udf(
            spark,
            lambda texts: broadcast_model.value._predict(texts, min_odds),
            _PREDICTION_SCHEMA,
        )

    def _predict(self, texts: pa.Array, min_odds: float) -> pa.Array:
        # The last column is for "undetermined".
        probs = np.zeros((len(texts), len(self.languages) + 1))
        if self.languages:
            # Two codewords differ in about half their bits, so scale the distances by two.
            logits = -2 * self.distances(self.margins(texts))
            probs[:, :-1] = np.exp(
                logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
            )
        probs *= pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)[
            :, None
        ]
        score = probs.max(axis=1)
        best_indices = np.where(score > 0, probs.argmax(axis=1), len(self.languages))
        probs[np.arange(len(texts)), best_indices] = 0
        columns = {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(best_indices),
            "score": score,
            "ambiguous": (score == 0) | (score < min_odds * probs.max(axis=1)),
        }
        return pa.record_batch(columns).to_struct_array()

    def _sampled_margins(
        self, labelled_df: DataFrame, doc_counts: dict[str, int], limit: int
    ) -> pa.Table:
        """Collect ``lang`` and ``margins`` for at most ``limit`` distinct texts per language.

        Duplicates share a hash and are sampled together, so a heavily duplicated language yields
        too few texts. Such languages are resampled with a larger fraction.
        """
        spark = labelled_df.sparkSession
        broadcast_model = spark.sparkContext.broadcast(self)
        margins_col = apply_text_udf(
            spark,
            lambda texts: pa.array(broadcast_model.value.margins(texts).tolist()),
            "array<double>",
        ).alias("margins")
        fractions = {
            language: limit / doc_count for language, doc_count in doc_counts.items()
        }
        while True:
            sample = (
                _sample_per_language(labelled_df, fractions, limit)
                .select("lang", "draw", margins_col)
                .toArrow()
            )
            sample_counts = Counter(sample["lang"].to_pylist())
            retry_fractions = {
                language: 2 * fraction * limit / (sample_counts[language] + 1)
                for language, fraction in fractions.items()
                if fraction < 1 and sample_counts[language] < limit / 4
            }
            if not retry_fractions:
                return sample.sort_by([("lang", "ascending"), ("draw", "ascending")])
            fractions |= retry_fractions

    def _calibrated(self, sample: pa.Table) -> Self:
        margins = (
            pc.list_flatten(sample["margins"]).to_numpy().reshape(-1, len(self.weights))
        )
        language_indices = pc.index_in(
            sample["lang"], pa.array(self.languages)
        ).to_numpy()
        target_bits = self.codewords[language_indices] > 0
        scales = np.array(
            [
                LogisticFit.of(
                    bit_margins[:, None], smooth_labels(bit_labels), ridge=1e-3
                ).weights.clip(min=0)
                for bit_margins, bit_labels in zip(margins.T, target_bits.T)
            ],
            np.float32,
        )
        correct_counts = np.ones(self.codewords.shape)
        np.add.at(correct_counts, language_indices, (margins > 0) == target_bits)
        reliability = correct_counts / correct_counts.sum(axis=1, keepdims=True)
        return dataclasses.replace(
            self, weights=self.weights * scales, reliability=reliability
        )


def build_codewords(n_languages: int) -> np.ndarray:
    """Build well-separated codewords: the exhaustive code, or the best of many random balanced codes."""
    if n_languages <= EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2 ** max(n_languages - 1, 0))
        return 2.0 * ((splits >> np.arange(n_languages)[:, None]) & 1) - 1
    n_bits = math.ceil(10 * math.log2(n_languages))
    balanced_code = np.tile(np.resize([1.0, -1.0], n_languages)[:, None], n_bits)
    rng = np.random.default_rng(0)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.split(pc.utf8_lower(texts), NON_LETTER_SPLIT_TABLE)
    return byte_ngrams(words.texts(), max(GRAM_LENGTHS), b" ", b" ")


def _hash_features(ngrams: np.ndarray) -> Iterator[np.ndarray]:
    """For each n-gram length, yield the hashes of the n-grams ending at each byte."""
    for length in GRAM_LENGTHS:
        hashed = ngrams & np.uint64(256**length - 1)
        hashed *= np.uint64(0x9E3779B97F4A7C15)
        hashed >>= 64 - FEATURE_BITS
        yield hashed.view(np.int64)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(2**FEATURE_BITS, np.int64))
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for chunk in iter_slices(texts):
                for features in _hash_features(_extract_ngrams(texts[chunk])[0]):
                    counts[language.as_py()] += np.bincount(
                        features, minlength=2**FEATURE_BITS
                    )
    for language, feature_counts in counts.items():
        features = np.flatnonzero(feature_counts)
        yield pa.record_batch(
            {
                "cell": (language << FEATURE_BITS) + features,
                "n": feature_counts[features],
            }
        )


def _feature_frequencies(labelled_df: DataFrame, languages: list[str]) -> np.ndarray:
    """Compute the relative frequency of each n-gram feature, with one row per language."""
    prepare_workers(labelled_df.sparkSession)
    language_idx = array_position(lit(languages), col("lang")) - 1
    sparse_counts = (
        labelled_df.select(language_idx.alias("language"), "text")
        .mapInArrow(_count_features, "cell long, n long")
        .groupBy(col("cell").cast("int").alias("cell"))
        .agg(F.sum("n").cast("float").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), 2**FEATURE_BITS), np.float32)
    counts.flat[sparse_counts["cell"].to_numpy()] = sparse_counts["n"].to_numpy()
    return counts / counts.sum(axis=1, keepdims=True)


def _log_ratios(frequencies: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    def compute_log_mean(class_mask: np.ndarray) -> np.ndarray:
        # Both classes use the same smoothing constant, so unseen n-grams get a weight of 0.
        language_weights = (class_mask / class_mask.sum(axis=0)).astype(np.float32)
        return np.log(language_weights.T @ frequencies + np.float32(2.0**-FEATURE_BITS))

    return compute_log_mean(codewords > 0) - compute_log_mean(codewords < 0)


def _sample_per_language(
    labelled_df: DataFrame, fractions: dict[str, float], limit: int
) -> DataFrame:
    """Sample at most ``limit`` distinct texts per language, using the text hash in ``draw``."""
    fraction = map_from_arrays(lit(list(fractions)), lit(list(fractions.values())))[
        col("lang")
    ]
    sampled_df = labelled_df.withColumn("draw", xxhash64("text"))
    sampled_df = sampled_df.filter(is_sampled(col("draw"), fraction)).distinct()
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return sampled_df.withColumn("place", row_number).filter(col("place") <= limit)
