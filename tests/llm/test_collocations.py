"""Test phrase mining and collocation scoring against brute-force n-gram counts."""

import random
import re
from collections import Counter
from itertools import islice
from unittest.mock import Mock

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from pesoledger.llm import phrase_sets, queries
from pesoledger.llm.collocations import cohesion, score_collocations, top_per_language
from pesoledger.llm.phrase_sets import Clauses, PhraseBloomFilter, PhraseCodebook
from pesoledger.llm.phrases import (
    PhraseSearchConfig,
    _count,
    _sample_candidates,
    find_frequent_phrases,
)
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, values


def count_phrases(rows, max_words=5):
    """Count n-grams by (language, word tuple). The empty tuple holds the total word count."""
    counts = Counter()
    for _, text, *rest in rows:
        lang = rest[0] if rest and rest[0] is not None else "und"
        for clause in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", clause)
            counts[lang, ()] += len(words)
            for length in range(1, max_words + 1):
                ngrams = zip(*(words[offset:] for offset in range(length)))
                counts.update((lang, ngram) for ngram in ngrams)
    return counts


def count_frequent_phrases(rows, min_count, max_words=5):
    return {
        key: count
        for key, count in count_phrases(rows, max_words).items()
        if count >= min_count
    }


def rank_phrases(counts, limit, percent=100):
    subsumed = {
        (lang, words[start:end])
        for (lang, words), count in counts.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + 1)
        if end - start < len(words)
        and 100 * count >= percent * counts[lang, words[start:end]]
    }
    scored = []
    for (lang, words), count in counts.items():
        if len(words) > 1 and (lang, words) not in subsumed:
            total_words, splits = counts[lang, ()], range(1, len(words))
            split_counts = [
                (split, counts[lang, words[:split]], counts[lang, words[split:]])
                for split in splits
            ]
            score, split, *part_counts = min(
                (1000 * count * total_words // (x * y), split, x, y)
                for split, x, y in split_counts
            )
            scored.append(
                (lang, " ".join(words), count, *part_counts, total_words, score, split)
            )
    scored.sort(key=lambda row: (-row[6], -row[2], row[1].encode()))
    return sorted(
        (lang, rank, *row[1:])
        for lang in {row[0] for row in scored}
        for rank, row in enumerate([row for row in scored if row[0] == lang][:limit], 1)
    )


def make_corpus():
    rng = random.Random(3)
    fragments = [
        *"abcdeÉé語",
        "A",
        "x\0y",
        "new york",
        "one two three four five six",
        "ha ha ha",
    ]
    separators = [
        *"     \t",
        "  ",
        ". ",
        ",",
        "\n",
        "\r",
        "?!",
        ";",
        ":",
        "\v",
        "\f",
        "\xa0",
    ]
    texts = (
        "".join(
            rng.choice(fragments) + rng.choice(separators)
            for _ in range(rng.randint(0, 40))
        )
        for _ in range(300)
    )
    langs = ["en", "en", "fr", None, "und", "", "a\nb"]
    return [(doc_id, text, rng.choice(langs)) for doc_id, text in enumerate(texts, 100)]


def collect_phrase_counts(counts_df):
    rows = values(counts_df, "lang", "phrase", "words", "count")
    assert len({row[:2] for row in rows}) == len(rows)
    return {
        (lang, tuple(phrase.split(" "))[:length]): count
        for lang, phrase, length, count in rows
    }


@pytest.mark.parametrize(
    ("settings", "passes"),
    [
        ({"sample_fraction": 1, "sample_slack": 1}, range(1, 2)),
        ({"sample_fraction": 0.2, "sample_slack": 1.5}, range(2, 6)),
        ({"sample_fraction": 0}, range(5, 6)),
        ({"sample_fraction": 0.2, "sample_slack": 3, "filter_bytes": 64}, range(1, 6)),
    ],
    ids=["closed at once", "border failures", "nothing proposed", "overfull filters"],
)
def test_counts_are_exact_regardless_of_sampled_candidates(spark, settings, passes):
    rows = [*make_corpus(), *make_edge_case_rows(long_words=2000)]
    docs_df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "phrase", lit(1)
    )
    counts_df = find_frequent_phrases(
        docs_df, PhraseSearchConfig(min_count=6, **settings)
    )
    assert collect_phrase_counts(counts_df) == count_frequent_phrases(rows, 6)
    assert max(values(counts_df, "pass_no")) in passes


def test_counts_phrases_across_slice_boundaries(spark):
    rows = [(1, "up and down " * 400_000 + "the very end. " * 100)]
    config = PhraseSearchConfig(max_words=3, sample_fraction=1)
    assert collect_phrase_counts(
        find_frequent_phrases(documents(spark, rows), config)
    ) == count_frequent_phrases(rows, 100, 3)


def test_full_pass_prunes_most_infrequent_phrases(spark):
    rows = [
        (doc_id, f"{generate_text(doc_id, 60)} as it were", "en")
        for doc_id in range(400)
    ]
    texts_df = documents(spark, rows).select("lang", "text")
    config = PhraseSearchConfig()
    candidates, codebook = _sample_candidates(texts_df, config)
    phrase_counts = collect_phrase_counts(
        _count(texts_df, candidates, None, codebook, config.max_words, min_count=1)
    )
    multiword_phrases = {words for _, words in phrase_counts if len(words) > 1}
    assert ("as", "it", "were") in multiword_phrases
    assert len(multiword_phrases) < 0.02 * len(count_phrases(rows))


def test_counts_phrases_too_long_to_encode_and_edge_case_languages(spark):
    langs = [None, "", "\n", "en", "en ", "en\nup", "語"]
    texts = ["up we go on and on and on " * 2, "on", "", None]
    rows = [(1, text, lang) for lang in langs for text in texts] * 2
    config = PhraseSearchConfig(min_count=2, max_words=7, sample_fraction=1)
    assert collect_phrase_counts(
        find_frequent_phrases(documents(spark, rows), config)
    ) == count_frequent_phrases(rows, 2, 7)


@pytest.fixture
def shorthand(spark):
    word_counts = [("en", word, 9) for word in "abcdefg"] + [("fr", "a", 9)]
    return PhraseCodebook.of(
        create_df(spark, "lang string, phrase string, count long", word_counts)
    )


def decode_phrases(codebook, lang, text, length):
    """Encode and decode the phrases of the given length, skipping those without a code."""
    (clauses,) = Clauses.read([pa.record_batch({"lang": [lang], "text": [text]})])
    heads, tails = next(islice(codebook.codes(clauses), length - 1, None))
    return codebook.spelt(
        pa.array(heads[heads > 0]), pa.array(tails[heads > 0])
    ).to_pylist()


def test_codebook_round_trips_language_and_up_to_six_words(shorthand):
    assert decode_phrases(shorthand, "fr", "a b", 1) == ["fr\na"]
    assert decode_phrases(shorthand, "en", "a b c d x e f g", 4) == ["en\na b c d"]
    assert decode_phrases(shorthand, "en", "a b c d e f g", 6) == [
        "en\na b c d e f",
        "en\nb c d e f g",
    ]
    assert (
        decode_phrases(shorthand, "en", "a b c d e f g", 7)
        == decode_phrases(shorthand, "en", "a", 5)
        == []
    )


def test_codebook_index_is_built_once_for_all_slices(shorthand, monkeypatch):
    monkeypatch.setattr(phrase_sets, "pd", Mock(wraps=pd))
    for lang in ("en", "fr", "en"):
        assert decode_phrases(shorthand, lang, "a", 1) == [f"{lang}\na"]
    assert phrase_sets.pd.Index.call_count == 1


def test_bloom_filters_respect_size_limit(spark):
    phrases_df = spark.range(200_000).select(
        lit("en").alias("lang"), F.hex("id").alias("phrase")
    )
    bloom_filter = PhraseBloomFilter().lacking(phrases_df, filter_bytes=5000)
    assert [(length, bits.nbytes) for length, bits in bloom_filter.filters] == [
        (1, 4096)
    ]
    assert not bloom_filter.lacking(phrases_df, filter_bytes=5000)


@pytest.fixture(scope="module")
def counts(spark):
    return find_frequent_phrases(
        documents(spark, make_corpus()), PhraseSearchConfig(min_count=4)
    )


@pytest.mark.parametrize(("limit", "percent"), [(1000, 100), (7, 60)])
def test_scores_subsumption_and_ranks_match_reference(counts, limit, percent):
    top_df = top_per_language(score_collocations(counts, percent), limit)
    assert sorted(values(top_df)) == rank_phrases(
        count_frequent_phrases(make_corpus(), 4), limit, percent
    )


@pytest.mark.usefixtures("large_table_paths")
def test_scores_match_reference_without_broadcast_joins(counts):
    top_df = top_per_language(score_collocations(counts), 30)
    assert sorted(values(top_df)) == rank_phrases(
        count_frequent_phrases(make_corpus(), 4), 30
    )


def test_scores_are_exact_beyond_64_bits(spark):
    cases = [
        (10**12 + 1, 2 * 10**13 + 7, 10**12 + 3, 10**12 + 9),
        (3**25, 3**27, 3**26, 3**26 + 1),
    ]
    scores_df = create_df(spark, "a long, n long, l long, r long", cases).select(
        cohesion(*"anlr")
    )
    assert values(scores_df) == [
        1000 * a * n // (left * right) for a, n, left, right in cases
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "..."), (3, "too rare")]])
def test_corpus_without_frequent_phrases_has_no_collocations(spark, rows):
    assert top_per_language(
        score_collocations(find_frequent_phrases(documents(spark, rows))), 5
    ).isEmpty()


def test_top_collocations_match_reference_on_sample(spark, sample):
    rows = values(
        spark.read.parquet(f"{sample}/documents.parquet"), "doc_id", "text", "lang"
    )
    top_df = queries.top_collocations(spark, sample)
    assert top_df.dtypes[:8] == [
        (name, "string" if name in ("lang", "phrase") else "bigint")
        for name in "lang rank phrase a l r n score".split()
    ]
    assert (
        sorted(values(top_df))
        == rank_phrases(count_frequent_phrases(rows, 100), 2000)
        != []
    )
