"""Collocations: frequent phrases that occur far more often than their parts would suggest."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    col,
    concat_ws,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    split,
    struct,
    xxhash64,
)

from pesoledger.operators.skew import join_parent

# Pre-rank each language's phrases in this many partitions, so no single task sorts all of them.
RANKING_PARTITIONS = 256


def score_collocations(counts: DataFrame, subsumption_percent: int = 100) -> DataFrame:
    """Score the multi-word phrases in ``counts``, the output of ``find_frequent_phrases``.

    A split after ``cut`` words scores ``count * total_words / (left_count * right_count)``, in
    exact thousandths rounded down. Each phrase uses its lowest-scoring split, the first on a tie.
    A phrase is dropped if a longer phrase containing it accounts for at least
    ``subsumption_percent`` of its occurrences. The result is empty if no phrases are frequent.
    """
    words = split("phrase", " ")
    split_pos = col("cut")
    splits = _drop_subsumed_phrases(
        counts.filter(col("words") > 1), subsumption_percent
    ).select(
        "lang",
        "phrase",
        "count",
        explode(sequence(lit(1), col("words") - 1)).alias("cut"),
    )
    count_lookups = {
        "left_count": (F.slice(words, 1, split_pos), counts),
        "right_count": (F.slice(words, split_pos + 1, size(words)), counts),
        "total_words": (F.slice(words, 1, 0), counts.filter(col("words") == 0)),
    }
    df = splits
    for name, (subphrase, lookup_df) in count_lookups.items():
        join_key = _phrase_key(array_join(subphrase, " "))
        df = join_parent(
            df.select("*", join_key),
            lookup_df.select(_phrase_key(col("phrase")), col("count").alias(name)),
            "key",
            spread_by=["phrase"],
            keys_like=splits.select(join_key),
        ).drop("key")

    scored = df.withColumn(
        "score", cohesion("count", "total_words", "left_count", "right_count")
    )
    min_split = F.min(struct("score", "cut", "left_count", "right_count")).alias(
        "weakest"
    )
    return (
        scored.groupBy("lang", "phrase", "count", "total_words")
        .agg(min_split)
        .select("*", "weakest.*")
        .select("lang", "phrase", "count", *count_lookups, "score", "cut")
    )


def cohesion(count: str, total: str, left: str, right: str) -> Column:
    """Compute ``floor(1000 * count * total / (left * right))``; decimals avoid 64-bit overflow."""
    n_xy, n, n_x, n_y = (
        col(name).cast("decimal(19,0)") for name in (count, total, left, right)
    )
    return call_function("div", n_xy * n * 1000, n_x * n_y)


def top_per_language(scored: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` collocations per language, with a 1-based ``rank``.

    Ranks are ordered by score descending, count descending, then phrase in byte order.
    """

    def take_top(df: DataFrame, *keys: Column | str) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(
            desc("score"), desc("count"), "phrase"
        )
        return df.withColumn("rank", row_number().over(window)).filter(
            col("rank") <= limit
        )

    candidates = take_top(
        scored, "lang", pmod(xxhash64("phrase"), lit(RANKING_PARTITIONS))
    )
    return take_top(candidates, "lang").select(
        "lang", col("rank").cast("long"), *scored.drop("lang").columns
    )


def _drop_subsumed_phrases(phrases: DataFrame, percent: int) -> DataFrame:
    """Drop phrases with at least ``percent`` of their occurrences inside one longer phrase.

    Only one-word extensions are checked, since longer ones cannot be more frequent.
    """
    words = split("phrase", " ")
    subphrases = (
        array_join(F.slice(words, start, col("words") - 1), " ") for start in (1, 2)
    )
    extension_counts = (
        phrases.filter(col("words") > 2)
        .select("lang", explode(array(*subphrases)).alias("phrase"), "count")
        .groupBy("lang", "phrase")
        .agg(F.max("count").alias("longer"))
    )
    return phrases.join(extension_counts, ["lang", "phrase"], "left").filter(
        col("longer").isNull() | (100 * col("longer") < percent * col("count"))
    )


def _phrase_key(phrase: Column) -> Column:
    """Build a join key from language and phrase; phrases never contain the newline separator."""
    return concat_ws("\n", "lang", phrase).alias("key")
