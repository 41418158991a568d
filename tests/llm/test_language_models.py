import math
import zlib
from collections import Counter, defaultdict
from functools import cache
from importlib.resources import files

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pesoledger.llm.ppm import PpmModel
from pesoledger.llm.queries import code_lengths
from pesoledger.llm.tallies import most_common
from pesoledger.llm.unigram import UnigramModel
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import create_df, index_by_key, values

TRAINING_ROWS = [
    *enumerate([generate_text(n, 60, "abcdeno") for n in range(20)]),
    *make_edge_case_rows(10)[:9],
]


class ReferencePpm:
    """Byte-level reference implementation of PPM, using escape method D with exclusion."""

    def __init__(self, texts, order):
        self.order = order
        self.seen = defaultdict(Counter)
        for text in texts:
            for context, symbol in self.events(text):
                for start in range(order + 1):
                    self.seen[context[start:]][symbol] += 1

    def events(self, text):
        padded = b"\xff" * self.order + text + b"\xff"
        return [
            (padded[i : i + self.order], padded[i + self.order])
            for i in range(len(text) + 1)
        ]

    def chance(self, context, symbol):
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            counts = {
                s: n for s, n in self.seen[context[start:]].items() if s not in excluded
            }
            if symbol in counts:
                return (
                    escape_prob * (2 * counts[symbol] - 1) / (2 * sum(counts.values()))
                )
            if counts:
                escape_prob *= len(counts) / (2 * sum(counts.values()))
            excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    def score(self, text):
        return sum(
            n * math.log10(self.chance(*event))
            for event, n in Counter(self.events(text)).items()
        )


def approx_scored_rows(rows):
    """Sort rows by all fields except the trailing score, and wrap it in ``pytest.approx``."""
    return [(*row[:-1], pytest.approx(row[-1])) for row in sort_scored_rows(rows)]


def sort_scored_rows(rows):
    return sorted(rows, key=lambda row: repr(row[:-1]))


@pytest.mark.parametrize(
    ("order", "by_words", "broadcast_bytes"),
    [(0, False, 2**20), (2, True, 2000), (6, False, 0)],
)
@pytest.mark.usefixtures("large_table_paths")
def test_ppm_scores_match_reference(spark, order, by_words, broadcast_bytes):
    def encode_text(text):
        return b" ".join(split_words(text)) if by_words else (text or "").encode()

    rows = [*make_edge_case_rows(500), (-8, "a long echo " * 100_000)]
    reference = ReferencePpm([encode_text(text) for _, text in TRAINING_ROWS], order)
    model = PpmModel.train(
        with_conflicting_columns(documents(spark, TRAINING_ROWS)), order, by_words
    )
    scored_df = model.score(
        with_conflicting_columns(documents(spark, rows)), broadcast_bytes
    )
    expected = [
        (doc_id, len(encode_text(text)) + 1, reference.score(encode_text(text)))
        for doc_id, text in rows
    ]
    assert sort_scored_rows(
        values(scored_df, "doc_id", "n_symbols", "score")
    ) == approx_scored_rows(expected)


def test_loaded_ppm_model_matches_hand_computed_escape_with_exclusion(spark, tmp_path):
    PpmModel.train(documents(spark, [(1, "aab")]), order=1, folder=str(tmp_path))
    (row,) = (
        PpmModel.load(spark, str(tmp_path))
        .score(documents(spark, [(2, "b")]))
        .collect()
    )
    # P(escape | start) = 1/2, P("b") at order 0 with "a" excluded = 1/4, and P(end | "b") = 1/2.
    assert tuple(row) == (2, 2, 1, pytest.approx(math.log10(1 / 16)), pytest.approx(2))


def test_next_byte_probabilities_sum_to_one_per_context(spark):
    contexts = [
        int.from_bytes(context) for context in (b"\xff\xff", b"ab", b"za", b"zz")
    ]
    ngrams_df = create_df(
        spark,
        "key long",
        [
            (256 * context_key + byte,)
            for context_key in contexts
            for byte in range(256)
        ],
    )
    log_probs_df = PpmModel.train(documents(spark, TRAINING_ROWS), order=2).price(
        ngrams_df
    )
    by_context = log_probs_df.selectExpr(
        "key div 256 AS context", "pow(10, log10_p) AS p"
    ).groupBy("context")
    assert values(by_context.sum("p"), "sum(p)") == pytest.approx([1] * 4)


def test_handles_empty_input_and_rejects_invalid_order(spark):
    empty_df = documents(spark, [])
    docs_df = documents(spark, [(1, "ab c")])
    model = PpmModel.train(empty_df, order=1)
    assert values(model.score(docs_df), "bits_per_symbol") == [pytest.approx(8)]
    assert model.score(empty_df).count() == 0
    assert values(UnigramModel.train(empty_df).score(docs_df)) == [(1, 3, 0, 0)]
    with pytest.raises(ValueError, match="order"):
        PpmModel.train(docs_df, order=7)


@pytest.mark.parametrize("broadcast_bytes", [0, 1000, 2**20])
def test_unigram_scores_are_independent_of_broadcast_size(spark, broadcast_bytes):
    counts = Counter(
        token for _, text in TRAINING_ROWS for token in [*split_words(text), "end"]
    )
    expected = []
    for doc_id, text in make_edge_case_rows():
        token_counts = [counts[token] for token in [*split_words(text), "end"]]
        score = sum(math.log10(n + 1) for n in token_counts) - len(
            token_counts
        ) * math.log10(counts.total() + len(counts) + 1)
        expected.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), score)
        )
    model = UnigramModel.train(documents(spark, TRAINING_ROWS))
    scored_df = model.score(
        with_conflicting_columns(documents(spark, make_edge_case_rows())),
        broadcast_bytes,
    )
    assert sort_scored_rows(values(scored_df)) == approx_scored_rows(expected)


def test_most_common_returns_top_keys_within_broadcast_limit(spark):
    counts_df = create_df(
        spark, "key string, count long", [("a", 9), ("b", 4), ("c", 7), ("d" * 99, 3)]
    )
    assert [
        set(values(most_common(counts_df, max_bytes), "key"))
        for max_bytes in (16, 50, 160)
    ] == [
        set(),
        {"a"},
        {"a", "b", "c"},
    ]


def test_sample_scores_match_duckdb_and_reference_ppm(spark, sample):
    docs = pq.read_table(f"{sample}/documents.parquet")
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2
        for doc_id in docs["doc_id"].to_pylist()
    ]
    with duckdb.connect() as connection:
        connection.register("documents", docs)
        connection.register(
            "folds", pa.table({"doc_id": docs["doc_id"], "held_out": held_out})
        )
        expected = connection.sql(
            (files("pesoledger.llm") / "sql" / "unigram_scores.sql").read_text()
        )
        scored_df = code_lengths(spark, sample).cache()
        assert sort_scored_rows(
            values(scored_df, *expected.columns)
        ) == approx_scored_rows(expected.fetchall())
    avg_bits = index_by_key(
        scored_df.groupBy("held_out").avg("bits_per_symbol"),
        "held_out",
        "avg(bits_per_symbol)",
    )
    assert avg_bits[False] < avg_bits[True] < 3

    texts = [b" ".join(split_words(text)) for text in docs["text"].to_pylist()]
    reference = ReferencePpm(
        [text for text, is_held_out in zip(texts, held_out) if not is_held_out], 5
    )
    reference.chance = cache(reference.chance)
    reference_scores = list(
        zip(docs["doc_id"].to_pylist(), map(reference.score, texts))
    )
    assert sort_scored_rows(values(scored_df, "doc_id", "score")) == approx_scored_rows(
        reference_scores
    )
