"""Unigram model with add-one (Laplace) smoothing, used as a baseline for other language models."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log10, zeroifnull

from pesoledger.llm.tallies import count_keys, most_common, sum_log_probs
from pesoledger.llm.texts import Words


@dataclass(frozen=True)
class UnigramModel:
    """Word-level unigram language model.

    Texts are split on ASCII whitespace with A-Z lowercased, and each has one end token.
    """

    words: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int

    @classmethod
    def train(cls, docs: DataFrame) -> Self:
        counts_df = count_keys(docs, _words, "binary")
        n_texts = docs.count()
        n_words, n_distinct = counts_df.agg(
            zeroifnull(F.sum("count")), F.count("*")
        ).first()
        return cls(counts_df, n_texts, n_words + n_texts, n_distinct + (n_texts > 0))

    def score(self, docs: DataFrame, broadcast_bytes: int = 16 * 2**20) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and log10 probability ``score`` per row."""
        common_df = self._priced(most_common(self.words, broadcast_bytes))
        totals_df = sum_log_probs(
            docs,
            _words,
            common_df,
            lambda rare_df: self._priced(rare_df.join(self.words, "key", "left")),
        )
        return totals_df.select(
            "doc_id",
            (col("n_keys") + 1).alias("n_tokens"),
            (col("n_known") + int(self.n_texts > 0)).alias("n_known"),
            (col("log10_p") + self._log10_p(lit(self.n_texts))).alias("score"),
        )

    def _priced(self, counts_df: DataFrame) -> DataFrame:
        count = zeroifnull("count")
        return counts_df.select(
            "key", self._log10_p(count).alias("log10_p"), (count > 0).alias("known")
        )

    def _log10_p(self, count: Column) -> Column:
        return log10((count + 1.0) / (self.n_tokens + self.n_distinct + 1))


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words = Words.split(texts)
    return words.each().cast(pa.binary()), words.offsets
