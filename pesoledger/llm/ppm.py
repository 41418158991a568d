"""Score documents by their code length under a pretrained PPM model.

Prediction by partial matching (Cleary and Witten, 1984) encodes each byte in the longest context in
which it occurred during training. Each longer context seen in training costs an escape, and its
symbols are excluded from the shorter contexts. Escapes are estimated with method D (Howard, 1993):
in a context with ``d`` distinct bytes and a total count of ``n``, a byte with count ``c`` has
probability ``(c - 1/2) / n`` and the escape has probability ``d / 2n``. After the empty context,
the model falls back to a uniform distribution over the bytes that are not excluded.

The context trie is a table with one row per node, built, stored and traversed with Spark. A byte's
cost depends only on the bytes immediately before it, so each distinct n-gram is scored once.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    broadcast,
    col,
    collect_list,
    explode,
    lit,
    log10,
    map_filter,
    map_from_entries,
    map_keys,
    map_values,
    shiftleft,
    shiftright,
    size,
    struct,
    try_element_at,
    when,
)

from pesoledger.llm.tallies import count_keys, most_common, sum_log_probs
from pesoledger.llm.texts import Words, byte_ngrams
from pesoledger.operators.skew import join_parent
from pesoledger.sources.files import HadoopFileSystem
from pesoledger.sources.scratch import materialise, new_scratch_folder

# This byte never occurs in UTF-8, so it is safe to use as start padding and as the end marker.
BOUNDARY = b"\xff"

# A context and its next byte must fit in a positive 64-bit integer.
MAX_ORDER = 6

_NODE_SCHEMA = "context long, counts map<int, long>, depth int"


@dataclass(frozen=True)
class PpmModel:
    """A trained PPM model.

    ``trie`` has one node per context of up to ``order`` bytes: its ``depth``, its bytes packed into
    ``context`` (most recent byte least significant), and the ``counts`` of the up to 256 bytes that
    followed it. A node's parent is its context without the oldest byte.

    With ``by_words``, text is first normalised to single-space-separated words with A-Z lowercased,
    which makes scores comparable with those of a word-level model.
    """

    trie: DataFrame
    order: int
    by_words: bool

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        order: int = 5,
        by_words: bool = False,
        folder: str | None = None,
    ) -> Self:
        """Build a trie from the byte n-gram counts of all rows and write it to a new ``folder``.

        Duplicate rows are all counted. Empty input gives a uniform distribution over bytes. Without
        a ``folder``, the model is temporary and is deleted when the application exits.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"the order must be 0 to {MAX_ORDER}, not {order}")
        spark, is_scratch = docs.sparkSession, not folder
        folder = folder or new_scratch_folder(spark)
        ngrams = count_keys(docs, partial(_extract_ngrams, order, by_words), "long")
        levels = [_build_trie_nodes(ngrams, depth, order) for depth in range(order + 1)]
        reduce(DataFrame.union, levels).write.parquet(
            f"{folder}/trie", partitionBy="depth"
        )
        settings = {"order": order, "by_words": by_words}
        HadoopFileSystem(spark, folder).create_json(f"{folder}/settings.json", settings)
        if is_scratch:
            HadoopFileSystem(spark, folder).remove_at_exit(folder)
        return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        settings = HadoopFileSystem(spark, folder).read_json(f"{folder}/settings.json")
        return cls(
            spark.read.schema(_NODE_SCHEMA).parquet(f"{folder}/trie"), **settings
        )

    def score(self, docs: DataFrame, broadcast_bytes: int = 64 * 2**20) -> DataFrame:
        """Return one row per input row with the code length of its full text and end marker.

        The columns are ``doc_id``, which may be null or duplicated; ``n_symbols``; ``n_escaped``,
        the number of symbols not predicted by their longest context; ``score``, the log10
        probability; and ``bits_per_symbol``. An empty text consists of just the end marker.

        ``broadcast_bytes`` limits how much of the model is broadcast and does not affect scores.
        """
        extract_keys = partial(_extract_ngrams, self.order, self.by_words)
        totals = sum_log_probs(
            docs, extract_keys, self._common_grams(broadcast_bytes), self.price
        )
        return totals.select(
            "doc_id",
            col("n_keys").alias("n_symbols"),
            (col("n_keys") - col("n_known")).alias("n_escaped"),
            col("log10_p").alias("score"),
            (col("log10_p") * -math.log2(10) / col("n_keys")).alias("bits_per_symbol"),
        )

    def price(self, ngrams: DataFrame) -> DataFrame:
        """Compute ``log10_p`` for each ``key`` (a context and a byte) by backing off up the trie.

        ``known`` is true if the longest context predicts the byte. Encoded n-grams drop out of the
        traversal, and the skewed joins on short contexts are spread across tasks.
        """
        state = ngrams.select(
            "key",
            lit(1.0).alias("chance"),
            lit(None).cast("int").alias("coded_at"),
            array().cast("array<int>").alias("excluded"),
        )
        encoded_dfs = []
        for depth in range(self.order, -1, -1):
            nodes = self.trie.filter(col("depth") == depth).drop("depth")
            keyed = state.withColumn("context", _context(depth))
            if depth <= 1:
                # Safe to broadcast for any corpus: at most 257 nodes with 256 counts each.
                state = _code_or_escape(
                    keyed.join(broadcast(nodes), "context", "left"), depth
                )
                continue
            if depth == self.order:
                # No skew: at most 256 distinct n-grams share the same longest context.
                joined = keyed.join(nodes, "context", "left")
            else:
                joined = join_parent(keyed, nodes, "context", "left", spread_by=["key"])
            updated = materialise(_code_or_escape(joined, depth))
            encoded_dfs.append(updated.filter(col("coded_at").isNotNull()))
            state = updated.filter(col("coded_at").isNull())
        state = reduce(DataFrame.union, encoded_dfs, state)
        n_unseen = when(col("coded_at").isNull(), 256 - size("excluded")).otherwise(1)
        return state.select(
            "key",
            log10(col("chance") / n_unseen).alias("log10_p"),
            col("coded_at").eqNullSafe(self.order).alias("known"),
        )

    def _common_grams(self, max_bytes: int) -> DataFrame:
        """Score the most frequent n-grams. Their longest context predicts them, so none escapes."""
        leaves = self.trie.filter(col("depth") == self.order)
        entries = leaves.withColumn("total", _total_count(col("counts"))).select(
            "context", "total", explode("counts").alias("symbol", "count")
        )
        ngrams = entries.withColumn("key", shiftleft("context", 8) + col("symbol"))
        probability = _symbol_probability(col("count"), col("total"))
        return most_common(ngrams, max_bytes).select(
            "key", log10(probability).alias("log10_p"), lit(True).alias("known")
        )


def _extract_ngrams(
    order: int, by_words: bool, texts: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    texts = Words.split(texts).texts() if by_words else texts
    ngrams, offsets = byte_ngrams(texts, order + 1, BOUNDARY, BOUNDARY)
    return pa.array(ngrams.view(np.int64)), offsets


def _symbol() -> Column:
    return col("key").bitwiseAND(255).cast("int")


def _context(depth: int) -> Column:
    return shiftright("key", 8).bitwiseAND(256**depth - 1)


def _build_trie_nodes(ngrams: DataFrame, depth: int, order: int) -> DataFrame:
    entries = ngrams.select(
        _context(depth).alias("context"), _symbol().alias("symbol"), "count"
    )
    if depth < order:
        entries = entries.groupBy("context", "symbol").agg(
            F.sum("count").alias("count")
        )
    counts = map_from_entries(collect_list(struct("symbol", "count")))
    return entries.groupBy("context").agg(
        counts.alias("counts"), lit(depth).alias("depth")
    )


def _total_count(counts: Column) -> Column:
    return aggregate(map_values(counts), lit(0).cast("long"), lambda acc, n: acc + n)


def _symbol_probability(count: Column, total: Column) -> Column:
    return (count - 0.5) / total


def _code_or_escape(df: DataFrame, depth: int) -> DataFrame:
    """Encode each pending n-gram using its node's ``counts``, or apply the escape probability."""
    counts = col("counts")
    candidates = col("offered")
    allowed = map_filter(counts, lambda symbol, _: ~array_contains("excluded", symbol))
    df = df.withColumn("offered", when(col("coded_at").isNull(), allowed))
    count = try_element_at(candidates, _symbol())
    total = _total_count(candidates)
    step_probability = (
        when(count.isNotNull(), _symbol_probability(count, total))
        .when(size(candidates) > 0, size(candidates) / (2.0 * total))
        .otherwise(1.0)
    )
    # A parent's symbols are a superset of its child's, so this includes earlier exclusions.
    excluded = when(candidates.isNotNull(), map_keys(counts)).otherwise(col("excluded"))
    return df.select(
        "key",
        (col("chance") * step_probability).alias("chance"),
        when(count.isNotNull(), depth).otherwise(col("coded_at")).alias("coded_at"),
        when(count.isNull(), excluded).alias("excluded"),
    )
