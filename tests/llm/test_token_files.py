import json
import zlib
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from tokenizers import Tokenizer, normalizers
from tokenizers.models import WordLevel
from tokenizers.pre_tokenizers import ByteLevel

from pesoledger.llm.chunks import read_tokenizer
from pesoledger.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, token_file_index
from pesoledger.llm.token_files import DocumentEncoder, SequenceDataset, TokenFiles
from tests.llm.support import (
    EDGE_CASE_TEXT_LISTS,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import values

EOS_TOKEN_ID = 2


@pytest.fixture(scope="module")
def encoder():
    return DocumentEncoder(read_tokenizer(WORD_TOKENIZER), EOS_TOKEN_ID, by_word=True)


@pytest.fixture(scope="module")
def encode():
    reference_tokenizer = Tokenizer.from_str(read_tokenizer(WORD_TOKENIZER))
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def both_ways(request):
    return [
        DocumentEncoder(read_tokenizer(request.param), EOS_TOKEN_ID, by_word)
        for by_word in (True, False)
    ]


@settings(max_examples=400)
@given(texts=EDGE_CASE_TEXT_LISTS)
def test_per_word_encoding_matches_full_text_encoding(both_ways, texts):
    by_word, full_text = (
        [array.tolist() for array in doc_encoder.encode(pa.array(texts))]
        for doc_encoder in both_ways
    )
    assert by_word == full_text


def test_multi_word_tokens_fall_back_to_full_text_encoding():
    tokenizer_json = Tokenizer(
        WordLevel({"?": 0, "two words": 1, "one": 3}, unk_token="?")
    ).to_str()
    ids, _ = DocumentEncoder(tokenizer_json, EOS_TOKEN_ID, by_word=True).encode(
        pa.array(["one", "two words"])
    )
    assert ids.tolist() == [3, EOS_TOKEN_ID, 1, EOS_TOKEN_ID]


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: setattr(
            tokenizer, "normalizer", normalizers.Replace("a b", "c")
        ),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", ByteLevel(add_prefix_space=True)
        ),
        lambda tokenizer: tokenizer.add_tokens(["a b"]),
    ],
)
def test_per_word_encoding_requires_compatible_tokenizer(both_ways, change):
    assert [doc_encoder.by_word for doc_encoder in both_ways] == [True, False]
    modified_tokenizer = Tokenizer.from_str(both_ways[0].definition)
    change(modified_tokenizer)
    ids, _ = DocumentEncoder(modified_tokenizer.to_str(), EOS_TOKEN_ID).encode(
        pa.array(["", "so a b, then"])
    )
    assert ids.tolist() == [
        EOS_TOKEN_ID,
        *modified_tokenizer.encode("so a b, then").ids,
        EOS_TOKEN_ID,
    ]


@pytest.mark.parametrize("length", [1, 7, 2048])
def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, tmp_path, configure, encoder, encode, length
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    rows = [
        *make_edge_case_rows(20_000),
        *((100 + n, generate_text(n, n)) for n in range(40)),
        (99, "a #% b #^ c"),
    ]
    assert EOS_TOKEN_ID in encode(rows[-1][1])[:-1]
    output_dir = str(tmp_path / "año 100%")
    TokenFiles.write(
        with_conflicting_columns(documents(spark, rows)), output_dir, encoder, length
    )

    token_files = TokenFiles.open(output_dir)
    doc_ids, offsets, ids = zip(*values(token_files.documents(spark).orderBy("start")))
    assert list(doc_ids) == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
        None,
    ]
    assert sorted(zip(doc_ids, ids), key=repr) == sorted(
        ((doc_id, encode(text)) for doc_id, text in rows), key=repr
    )
    assert list(offsets) == list(accumulate(map(len, ids[:-1]), initial=0))
    assert sorted(Path(output_dir).glob("*.arrows")) == [
        Path(output_dir, file.name) for file in token_files.files
    ]
    assert len(token_files.files) > 1 and sum(
        file.n_documents for file in token_files.files
    ) == len(rows)


def test_sequences_are_fixed_length_and_zero_copy(
    spark, tmp_path, configure, encoder, encode
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [(n, generate_text(n, 30)) for n in range(50)]
    token_files = TokenFiles.write(
        documents(spark, rows), str(tmp_path / "ids"), encoder, 64
    )
    with pa.ipc.open_stream(tmp_path / "ids" / token_files.files[0].name) as stream:
        assert stream.schema.types[:2] == [
            pa.list_(pa.uint16(), 64),
            pa.list_(pa.bool_(), 64),
        ]

    sequences = SequenceDataset(token_files)
    allocated_before = pa.total_allocated_bytes()
    items = [sequences[index] for index in reversed(range(len(sequences)))][::-1]
    assert pa.total_allocated_bytes() <= allocated_before
    assert all(
        len(ids) == len(mask) == 64 and not ids.flags.owndata for ids, mask in items
    )
    unpadded = np.concatenate(
        [ids[mask.to_numpy(zero_copy_only=False)] for ids, mask in items]
    )
    assert unpadded.tolist() == list(
        chain.from_iterable(encode(text) for _, text in rows)
    )
    assert sum(mask.false_count > 0 for _, mask in items) <= len(token_files.files)
    with pytest.raises(IndexError):
        sequences[len(sequences)]


def test_large_token_ids_use_32_bits(spark, tmp_path):
    large_id_encoder = DocumentEncoder(read_tokenizer(BYTE_TOKENIZER), end_id=70_000)
    token_files = TokenFiles.write(
        documents(spark, [(1, "a")]), str(tmp_path / "ids"), large_id_encoder, 4
    )
    assert SequenceDataset(token_files)[0][0].tolist() == [64, 70_000, 0, 0]


def test_empty_input_writes_manifest_and_overwrite_is_rejected(
    spark, tmp_path, encoder
):
    token_files = TokenFiles.write(documents(spark, []), str(tmp_path / "ids"), encoder)
    assert json.loads((tmp_path / "ids" / "manifest.json").read_text())["files"] == []
    assert (
        token_files.documents(spark).count() == len(SequenceDataset(token_files)) == 0
    )
    with pytest.raises(FileExistsError):
        TokenFiles.write(documents(spark, [(1, "a")]), str(tmp_path / "ids"), encoder)


def test_token_file_index_matches_reference_on_sample_corpus(
    spark, small_sample, encode
):
    docs = sorted(
        values(
            spark.read.parquet(f"{small_sample}/documents.parquet"), "doc_id", "text"
        )
    )
    ids = [np.array(encode(text), "<u4") for _, text in docs]
    expected = zip(
        dict(docs),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert sorted(values(token_file_index(spark, small_sample))) == list(expected)
