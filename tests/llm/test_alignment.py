"""Test cross-tokenizer alignment against tokenizers, SentencePiece and pure-Python counts."""

import hashlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pesoledger.llm import queries
from pesoledger.llm.alignment import Aligner
from pesoledger.llm.bitmaps import CAPACITY, Bitmaps
from pesoledger.llm.bpe import ByteBpe
from pesoledger.llm.chunks import read_tokenizer, tokenizer_path
from pesoledger.llm.pair_index import PairIndex
from pesoledger.llm.pieces import SentencePieceTokenizer
from tests.llm.support import (
    EDGE_CASE_TEXT_LISTS,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, values

COLUMNS = "doc_id n_a n_b n_groups n_links n_best count_sum groups".split()


@cache
def libraries():
    tokenizer_a = Tokenizer.from_str(read_tokenizer(queries.BYTE_TOKENIZER))
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(
        model_file=str(tokenizer_path(queries.PIECE_TOKENIZER))
    )


@pytest.fixture(scope="module")
def aligner():
    return Aligner(
        ByteBpe.load(queries.BYTE_TOKENIZER).without_special_tokens(),
        SentencePieceTokenizer.load(queries.PIECE_TOKENIZER),
    )


def parse_groups(text):
    """Return the token IDs from tokenizers A and B for each alignment group."""
    tokenizer_a, tokenizer_b = libraries()
    a_encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    b_ids = tokenizer_b.encode(text or "")
    piece_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, map(tokenizer_b.id_to_piece, b_ids))
    ]
    if not text or b"".join(piece_bytes) != f" {text}".encode():
        return []
    # Byte-level tokens use one character per byte, so string length equals byte length.
    a_ends = dict(zip(accumulate(map(len, a_encoding.tokens)), a_encoding.ids))
    b_ends = dict(zip(accumulate(map(len, piece_bytes)), b_ids))
    groups = [([], [])]
    for end in sorted(a_ends | b_ends):
        for side, ends in zip(groups[-1], (a_ends, b_ends)):
            side += [ends[end]] if end in ends else []
        if end in a_ends and end in b_ends:
            groups.append(([], []))
    return groups[:-1]


def get_links(groups):
    return [(a[-1], b[-1]) for a, b in groups]


def format_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def expected_scores(rows):
    aligned = [(doc_id, parse_groups(text)) for doc_id, text in rows]
    link_counts = Counter(link for _, groups in aligned for link in get_links(groups))
    max_counts = defaultdict(int)
    for (_, b), count in link_counts.items():
        max_counts[b] = max(max_counts[b], count)
    return [
        (
            doc_id,
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(get_links(groups)),
            sum(link_counts[link] == max_counts[link[1]] for link in get_links(groups)),
            sum(link_counts[link] for link in get_links(groups)),
            format_groups(groups),
        )
        for doc_id, groups in aligned
    ]


def make_alignment_rows():
    special_texts = [
        "<|endoftext|> <s></s> <unk> <0x41>",
        "a ▁ b",
        " ",
        "end ",
        "a   b  ",
        "x" * 3000,
    ]
    plain_texts = [generate_text(i % 40, i, "abcd") for i in range(60)]
    return [
        *make_edge_case_rows(long_words=120_000),
        *enumerate([*special_texts, *plain_texts, "the " * 700], 100),
    ]


@settings(max_examples=200)
@given(
    st.lists(
        st.sets(st.integers(0, 70) | st.integers(0, CAPACITY - 1)),
        min_size=1,
        max_size=6,
    )
)
def test_bitmaps_match_set_semantics(sets):
    def to_sets(bitmaps):
        bitmap_ids, members = bitmaps.members()
        return [set(members[bitmap_ids == i]) for i in range(len(bitmaps.offsets) - 1)]

    entries = [
        (bitmap_id, member)
        for bitmap_id, members in enumerate(sets)
        for member in members
    ]
    original = Bitmaps.of(*np.array(entries * 2, np.int64).reshape(-1, 2).T, len(sets))
    restored = Bitmaps.from_arrow(original.to_arrow())
    assert to_sets(restored) == sets
    assert restored.popcounts().tolist() == list(map(len, sets))
    expected_unions = [set().union(*sets[::2]), set().union(*sets[1::2])]
    assert to_sets(restored.merged(np.arange(len(sets)) % 2, 2)) == expected_unions


@settings(max_examples=400)
@given(texts=EDGE_CASE_TEXT_LISTS)
def test_groups_match_reference_tokenizers(aligner, texts):
    serialized = aligner.written(aligner.align_batch(pa.array(texts)))
    assert serialized.to_pylist() == [
        format_groups(parse_groups(text)) for text in texts
    ]


def test_encodes_whole_texts_when_pieces_span_word_boundaries():
    tokenizer = SentencePieceTokenizer.load(queries.PIECE_TOKENIZER)
    tokenizer.spellings = pa.array([b" of the"], pa.large_binary())
    ids, _ = tokenizer.encode_batch(pa.array([" one of the few"]))
    assert tokenizer._by_word is None
    assert ids.tolist() == libraries()[1].encode("one of the few")


@pytest.mark.parametrize("block_entries", [1, 2**20])
def test_scores_match_reference_for_any_block_size(
    spark, aligner, configure, block_entries
):
    configure(
        "spark.sql.execution.arrow.maxRecordsPerBatch",
        7 if block_entries == 1 else 10_000,
    )
    docs_df = with_conflicting_columns(
        documents(spark, make_alignment_rows())
    ).withColumn("groups", lit(1))
    index = PairIndex.build(
        docs_df, aligner, keep=["groups"], block_entries=block_entries
    )
    assert index.scores().columns == COLUMNS
    assert to_multiset(index.scores()) == Counter(
        expected_scores(make_alignment_rows())
    )


def test_saved_index_counts_pairs_and_finds_their_documents(spark, aligner, tmp_path):
    rows = [(doc_id, generate_text(doc_id % 50, 30, "abcde")) for doc_id in range(70)]
    PairIndex.build(documents(spark, rows), aligner, folder=str(tmp_path / "index"))
    index = PairIndex.load(spark, str(tmp_path / "index"))
    links_by_doc = {doc_id: get_links(parse_groups(text)) for doc_id, text in rows}
    link_counts = Counter(link for links in links_by_doc.values() for link in links)
    doc_counts = Counter(link for links in links_by_doc.values() for link in set(links))
    assert sorted(values(index.pairs, "a_id", "b_id", "links", "documents")) == sorted(
        (*link, link_counts[link], doc_counts[link]) for link in link_counts
    )
    rare_b_ids = [b for (_, b), _ in link_counts.most_common()[-5:]]
    assert sorted(values(index.documents_with(col("b_id").isin(rare_b_ids)))) == [
        doc_id
        for doc_id, links in links_by_doc.items()
        if any(b in rare_b_ids for _, b in links)
    ]


def test_align_adds_token_id_and_group_size_arrays(spark, aligner):
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows(long_words=10))
    ).withColumn("alignment", lit(0))
    aligned_df = aligner.align(docs_df)
    assert aligned_df.columns == docs_df.columns
    for text, (a_ids, b_ids, a_sizes, b_sizes) in values(
        aligned_df, "text", "alignment"
    ):
        groups = parse_groups(text)
        assert a_ids == [token_id for a, _ in groups for token_id in a]
        assert b_ids == [token_id for _, b in groups for token_id in b]
        assert list(zip(a_sizes, b_sizes)) == [(len(a), len(b)) for a, b in groups]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_tokens_has_zero_scores_and_no_pairs(spark, aligner, rows):
    index = PairIndex.build(documents(spark, rows), aligner)
    assert sorted(values(index.scores())) == [
        (doc_id, 0, 0, 0, 0, 0, 0) for doc_id, _ in rows
    ]
    assert index.pairs.count() == 0


def test_token_alignments_match_reference_on_sample(spark, small_sample):
    rows = values(
        spark.read.parquet(f"{small_sample}/documents.parquet"), "doc_id", "text"
    )
    assert to_multiset(queries.token_alignments(spark, small_sample)) == Counter(
        (*scores, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *scores, groups in expected_scores(rows)
    )
