import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from pyspark.sql.functions import lit, unhex
from tokenizers import Tokenizer

from pesoledger.llm import chunks
from pesoledger.llm.bpe import ByteBpe, Merges
from pesoledger.llm.chunks import build_id_lists, read_tokenizer
from pesoledger.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from tests.llm.support import (
    EDGE_CASE_TEXT_LISTS,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df, values


@pytest.fixture(scope="module")
def codec():
    return ByteBpe.load(BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(read_tokenizer(BYTE_TOKENIZER))


def assert_encoding_matches_library(codec, library, texts):
    ids = build_id_lists(*codec.encode_batch(pa.array(texts)))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec.decode_batch(ids).to_pylist() == texts


@settings(max_examples=400)
@given(texts=EDGE_CASE_TEXT_LISTS)
@example(texts=["ends in a gap\n\n", "next"])
def test_token_ids_match_library(codec, library, texts):
    assert_encoding_matches_library(codec, library, texts)


def test_pretokenization_matches_library_across_unicode_ranges(codec, library):
    code_points = [*range(0x900), *range(0x2000, 0x2070), *range(0x10000, 0x34000, 97)]
    assert_encoding_matches_library(
        codec, library, [f"a{c}'s 1{c}2  {c}!\n\n{c}" for c in map(chr, code_points)]
    )


def test_encodes_very_long_words(codec, library):
    words = [
        "a" * 50_001,
        " " * 20_000,
        "=-" * 9000,
        generate_text(0, 20_000).replace(" ", ""),
        "語" * 5000,
    ]
    assert_encoding_matches_library(codec, library, words)


def test_cache_eviction_does_not_change_token_ids(library, monkeypatch):
    monkeypatch.setattr(chunks, "MAX_REMEMBERED_BYTES", 5000)
    small_cache_codec = ByteBpe.load(BYTE_TOKENIZER)
    for seed in [*range(8), *range(8)]:
        assert_encoding_matches_library(
            small_cache_codec, library, [generate_text(seed, 50)]
        )


def test_scan_and_heap_agree_and_merge_leftmost_first():
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "aa", "ab", "aab", "ba", "aaaa"])
    }
    merges = Merges(vocabulary, ["a a", "aa b", "b a", "a b", "aa aa"])
    assert merges.by_scan([0, 0, 0]) == [2, 0]
    rng = random.Random(0)
    for _ in range(500):
        ids = rng.choices([0, 0, 1], k=rng.randrange(20))
        assert merges.by_scan(list(ids)) == merges.by_heap(ids)


def test_edge_case_rows_round_trip(spark, codec, library):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows(60_000)))
    decoded_df = codec.decode(codec.encode(docs_df))
    assert decoded_df.columns == [*docs_df.columns, "decoded"]
    rows = values(decoded_df, "text", "ids", "decoded")
    assert rows == [
        (text, library.encode(text or "").ids, text or "") for text, _, _ in rows
    ]
    assert values(codec.round_trip(docs_df), "text", "ids", "decoded") == rows
    assert len(rows) == docs_df.count() and codec.encode(docs_df.limit(0)).count() == 0


def test_invalid_utf8_is_replaced_before_encoding(spark, codec):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    invalid_df = spark.range(1).select(
        unhex(lit("61ff62")).cast("string").alias("text")
    )
    assert values(codec.round_trip(invalid_df), "decoded") == ["a�b"]


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(spark, codec, library):
    rng = random.Random(0)
    id_lists = [rng.choices([*range(90, 300), 50_256], k=12) for _ in range(200)]
    ids_df = create_df(
        spark,
        "ids array<int>",
        [(ids,) for ids in [*id_lists, None, [64, None, -1, 10**6, 65]]],
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert values(codec.decode(ids_df), "decoded") == [*expected, "", "ab"]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="a normalizer.*end_of_word_suffix"):
        ByteBpe.load(WORD_TOKENIZER)


def test_digests_match_library_on_sample(spark, small_sample, library):
    expected = Counter()
    for doc_id, text in values(
        spark.read.parquet(f"{small_sample}/documents.parquet"), "doc_id", "text"
    ):
        ids = np.array(library.encode(text).ids, "<u4")
        expected[
            doc_id,
            len(ids),
            *(hashlib.sha256(x).hexdigest() for x in (ids, text.encode())),
        ] += 1
    assert to_multiset(bpe_round_trip(spark, small_sample)) == expected
