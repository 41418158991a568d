"""Exact counts of all frequent phrases per language, using Toivonen's sampling algorithm.

Candidate phrases are mined from a sample at a lowered threshold. One pass over the corpus then
counts the candidates and their negative border: the non-candidates whose proper subphrases are all
candidates. Every other phrase contains a border phrase, so if no border phrase is frequent, the
result is complete.

A frequent border phrase is a sampling failure. It is added to the candidates, and another pass
counts the new part of the border, repeating until there are no failures. These passes scan only the
clauses that contain a failure. The sample therefore affects the cost, but never the result.

Toivonen, "Sampling Large Databases for Association Rules", VLDB 1996.
"""

import math
from collections.abc import Iterator, Sized
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    left,
    lit,
    make_valid_utf8,
    regexp_count,
    substring_index,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pesoledger.llm.phrase_sets import (
    Clauses,
    PhraseBloomFilter,
    PhraseCodebook,
    prefix_with_language,
)
from pesoledger.llm.texts import parent_indices
from pesoledger.llm.workers import prepare_workers, sanitize_text
from pesoledger.sources.scratch import materialise

UNKNOWN_LANGUAGE = "und"

# Most rows populate only the last two columns, and compress best when those are adjacent.
_COUNTS_SCHEMA = pa.schema(
    {
        "spelling": pa.string(),
        "tail": pa.int64(),
        "head": pa.int64(),
        "count": pa.int64(),
    }
)
_TEXTS_SCHEMA = pa.schema({"lang": pa.string(), "text": pa.string()})


@dataclass(frozen=True)
class PhraseSearchConfig:
    """Settings for frequent phrase mining. The last three affect only performance.

    The sample covers ``sample_fraction`` of the documents. A phrase becomes a candidate if its
    sample count reaches ``min_count * sample_fraction * sample_slack``. The candidates of each
    length are broadcast in at most ``filter_bytes``; a saturated filter has more false positives,
    so more rare phrases are counted unnecessarily.
    """

    min_count: int = 100
    max_words: int = 5
    sample_fraction: float = 0.1
    sample_slack: float = 0.4
    filter_bytes: int = 16 * 2**20

    def __post_init__(self) -> None:
        if min(self.min_count, self.max_words, self.filter_bytes // 8) < 1:
            raise ValueError(
                "min_count, max_words and filter_bytes / 8 must be at least 1"
            )


def find_frequent_phrases(
    docs: DataFrame, config: PhraseSearchConfig = PhraseSearchConfig()
) -> DataFrame:
    """Return the ``count`` of each (``lang``, ``phrase``) that occurs at least ``min_count`` times.

    ``words`` is the phrase length and ``pass_no`` is the pass that counted it. The result includes
    single words and the empty phrase, whose count is the language's total word count.

    Only ``lang`` and ``text`` are read. A null language becomes ``und``, and a null or empty text
    has no words. Texts are not truncated, and overlapping occurrences and duplicate rows all count.
    """
    prepare_workers(docs.sparkSession)
    lang = make_valid_utf8(coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)))
    texts = docs.select(lang.alias("lang"), sanitize_text().alias("text"))
    candidates, codebook = _sample_candidates(texts, config)
    counted, pass_results = None, []
    while True:
        counts = _count(
            texts, candidates, counted, codebook, config.max_words, config.min_count
        )
        frequent = materialise(counts)
        pass_results.append(frequent.withColumn("pass_no", lit(len(pass_results) + 1)))
        extensible = frequent.where(col("words") < config.max_words)
        if not (failures := candidates.lacking(extensible, config.filter_bytes)):
            return reduce(DataFrame.union, pass_results)
        if counted is None:
            texts = materialise(
                _filter_clauses_with_failures(
                    texts, failures, candidates, config.max_words - 1
                )
            )
        counted = candidates
        candidates = candidates | failures


def _sample_candidates(
    texts: DataFrame, config: PhraseSearchConfig
) -> tuple[PhraseBloomFilter, PhraseCodebook]:
    """Mine candidate phrases and build a codebook from a sample.

    Maximum-length phrases are skipped because they cannot be extended.
    """
    sample = materialise(texts.sample(float(config.sample_fraction), seed=0))
    threshold = math.ceil(
        config.min_count * config.sample_fraction * config.sample_slack
    )
    word_counts = materialise(
        _count(sample, PhraseBloomFilter(), None, PhraseCodebook(), 1, threshold)
    )
    codebook = PhraseCodebook.of(word_counts)
    counted = PhraseBloomFilter()
    candidates = counted.lacking(word_counts, config.filter_bytes)
    for length in range(2, config.max_words):
        # Materialise to avoid running two Python workers per task: one to decode and one to hash.
        frequent = materialise(
            _count(sample, candidates, counted, codebook, length, threshold)
        )
        if not (new_candidates := candidates.lacking(frequent, config.filter_bytes)):
            break
        counted = candidates
        candidates = candidates | new_candidates
    return candidates, codebook


def _count(
    texts: DataFrame,
    candidates: PhraseBloomFilter,
    counted: PhraseBloomFilter | None,
    codebook: PhraseCodebook,
    max_words: int,
    min_count: int,
) -> DataFrame:
    """Count the candidates and their negative border, excluding ``counted`` and its border.

    Hashes are used only to select phrases. Counts are grouped by the phrase's codes, falling back
    to its string key if it cannot be encoded.
    """
    lookups_bc = texts.sparkSession.sparkContext.broadcast(
        (candidates, counted, codebook)
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, previous, local_codebook = lookups_bc.value
        for clauses in Clauses.read(batches):
            if previous is None:
                yield _to_counts_batch(
                    clauses.words.offsets[-1:], spelling=[f"{clauses.lang}\n"]
                )
            counted_masks = (
                repeat(np.False_)
                if previous is None
                else previous.with_border(clauses, max_words)
            )
            levels = zip(
                current.with_border(clauses, max_words),
                counted_masks,
                local_codebook.codes(clauses),
            )
            for length, (is_selected, was_counted, (heads, tails)) in enumerate(
                levels, 1
            ):
                should_count = is_selected & ~was_counted
                encoded_indices = np.flatnonzero(should_count & (heads > 0))
                yield _count_code_pairs(heads[encoded_indices], tails[encoded_indices])
                unencoded = clauses.spelt(length, should_count & (heads == 0))
                ngrams, counts = pc.value_counts(unencoded).flatten()
                string_keys = prefix_with_language(
                    clauses.lang, pc.binary_slice(ngrams, 0, -1)
                )
                yield _to_counts_batch(counts, spelling=string_keys)

    def decode_phrases(heads: pa.Array, tails: pa.Array) -> pa.Array:
        return lookups_bc.value[2].spelt(heads, tails)

    decoded = arrow_udf(decode_phrases, "string")("head", "tail")
    # Split on the last newline: a language value may contain one, but a phrase cannot.
    phrase = substring_index("spelling", "\n", -1)
    lang = left("spelling", F.length("spelling") - F.length(phrase) - 1)
    return (
        texts.mapInArrow(count_partition, from_arrow_schema(_COUNTS_SCHEMA))
        .groupBy("spelling", "tail", "head")
        .agg(F.sum("count").alias("count"))
        .where(col("count") >= min_count)
        .withColumn("spelling", coalesce("spelling", decoded))
        .withColumns({"lang": lang, "phrase": phrase})
        .select(
            "lang",
            "phrase",
            "count",
            regexp_count("phrase", lit("[^ ]+")).alias("words"),
        )
    )


def _count_code_pairs(heads: np.ndarray, tails: np.ndarray) -> pa.RecordBatch:
    """Count each distinct (head, tail) pair. The output is sorted for better compression."""
    if not tails.any():
        heads, counts = np.unique(heads, return_counts=True)
        return _to_counts_batch(counts, head=heads)
    order = np.lexsort((tails, heads))
    heads, tails = heads[order], tails[order]
    starts = np.flatnonzero(np.diff(heads, prepend=0) | np.diff(tails, prepend=0))
    return _to_counts_batch(
        np.diff(starts, append=len(order)), head=heads[starts], tail=tails[starts]
    )


def _to_counts_batch(counts: Sized, **key_columns: object) -> pa.RecordBatch:
    columns = {"count": counts, **key_columns}
    arrays = [
        columns.get(field.name, pa.nulls(len(counts), field.type))
        for field in _COUNTS_SCHEMA
    ]
    return pa.record_batch(arrays, _COUNTS_SCHEMA)


def _filter_clauses_with_failures(
    texts: DataFrame,
    failures: PhraseBloomFilter,
    candidates: PhraseBloomFilter,
    max_words: int,
) -> DataFrame:
    """Keep the clauses that contain a failure. These cover every occurrence of a missed phrase."""
    filters_bc = texts.sparkSession.sparkContext.broadcast((failures, candidates))

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        failure_filter, candidate_filter = filters_bc.value
        for clauses in Clauses.read(batches):
            clause_indices = parent_indices(clauses.words.offsets)
            matches = []
            levels = zip(
                candidate_filter.with_border(clauses, max_words), clauses.hashes()
            )
            for length, (was_counted, hashes) in enumerate(levels, 1):
                starts = np.flatnonzero(was_counted)
                matches.append(
                    clause_indices[starts[failure_filter.holds(length, hashes[starts])]]
                )
            matched_clauses = clauses.words.texts().take(
                np.unique(np.concatenate(matches))
            )
            yield pa.record_batch(
                [pa.repeat(clauses.lang, len(matched_clauses)), matched_clauses],
                _TEXTS_SCHEMA,
            )

    return texts.mapInArrow(filter_partition, "lang string, text string")
