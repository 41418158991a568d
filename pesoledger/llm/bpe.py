"""Byte-level BPE encoding and decoding, from a vocabulary in the tokenizers library's JSON format.

Short words are merged by linear scan: one list holds the token ids, and another the merge rank of
each adjacent pair. The lowest-ranked pair (the leftmost on a tie) is merged and the neighbouring
ranks are updated, until no merge applies. This is quadratic overall, so long words use a heap to
apply the same merges.

Which characters count as letters depends on the Unicode version. To match the tokenizers library
exactly, text with characters outside the scripts that are stable across versions is delegated to
the library's pre-tokenizer.
"""

import heapq
import json
import re
from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from pesoledger.llm.chunks import (
    ChunkedEncoder,
    Encoded,
    build_id_lists,
    id_type,
    read_tokenizer,
)
from pesoledger.llm.texts import unflatten, flatten, counts_to_offsets
from pesoledger.llm.workers import prepare_workers, sanitize_text

SHORT_WORD_BYTES = 128

_NO_MERGE = 2**30 - 1

# Byte-level pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
_WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Anything but Latin, Greek, Cyrillic and general punctuation.
_UNICODE_VERSION_SENSITIVE = re.compile(r"[^\x00-\u052f\u2000-\u205f]")

# Bytes that a byte-level vocabulary maps to themselves; the rest map to U+0100 onward, in order.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}


class Merges:
    """Ranked BPE merge rules, applied to the token ids of a word."""

    def __init__(
        self, vocabulary: dict[str, int], merges: list[list[str] | str]
    ) -> None:
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self._ranks = {
            (vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(pairs)
        }
        self._results = [vocabulary[a + b] for a, b in pairs]

    def apply(self, ids: list[int]) -> list[int]:
        return self.by_scan(ids) if len(ids) <= SHORT_WORD_BYTES else self.by_heap(ids)

    def by_scan(self, ids: list[int]) -> list[int]:
        get_rank = self._ranks.get
        ranks = [get_rank(pair, _NO_MERGE) for pair in pairwise(ids)]
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            pos = ranks.index(min_rank)
            ids[pos] = merged_id = self._results[min_rank]
            del ids[pos + 1], ranks[pos]
            if pos > 0:
                ranks[pos - 1] = get_rank((ids[pos - 1], merged_id), _NO_MERGE)
            if pos < len(ranks):
                ranks[pos] = get_rank((merged_id, ids[pos + 1]), _NO_MERGE)
        return ids

    def by_heap(self, ids: list[int]) -> list[int]:
        # Doubly linked list. None marks the sentinel at each end and nodes removed by a merge.
        nodes = [None, *ids, None]
        prev_pos = array("q", range(-1, len(nodes)))
        next_pos = array("q", range(1, len(nodes) + 1))
        heap = []

        def push_candidate(pos: int) -> None:
            if (
                rank := self._ranks.get((nodes[pos], nodes[next_pos[pos]]))
            ) is not None:
                heapq.heappush(heap, rank * len(nodes) + pos)

        for pos in range(1, len(ids)):
            push_candidate(pos)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), len(nodes))
            right = next_pos[pos]
            if self._ranks.get((nodes[pos], nodes[right])) == rank:
                nodes[pos], nodes[right] = self._results[rank], None
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [token_id for token_id in nodes if token_id is not None]


class ByteBpe:
    """A byte-level BPE tokenizer whose lookup tables are built lazily in each process."""

    def __init__(self, definition: str) -> None:
        _check_supported(json.loads(definition))
        self._definition = definition

    @classmethod
    def load(cls, file: str, folder: str | None = None) -> Self:
        return cls(read_tokenizer(file, folder))

    def __getstate__(self) -> dict:
        return {"_definition": self._definition}

    def without_special_tokens(self) -> Self:
        """Return a tokenizer that treats special token strings as ordinary text."""
        definition = json.loads(self._definition)
        regular_tokens = [
            token for token in definition["added_tokens"] if not token["special"]
        ]
        return type(self)(json.dumps(definition | {"added_tokens": regular_tokens}))

    def encode(self, docs: DataFrame, output_col: str = "ids") -> DataFrame:
        """Add the token ids of each row's full ``text``; null or empty text gives an empty list.

        Added tokens in the text, such as an end marker, map to their ids. None are inserted.
        """
        prepare_workers(docs.sparkSession)
        tokenizer = docs.sparkSession.sparkContext.broadcast(self)

        def encode(texts: pa.Array) -> pa.Array:
            return build_id_lists(*tokenizer.value.encode_batch(texts))

        return docs.withColumn(
            output_col, arrow_udf(encode, "array<int>")(sanitize_text())
        )

    def decode(
        self, df: DataFrame, ids_col: str = "ids", output_col: str = "decoded"
    ) -> DataFrame:
        """Add the text decoded from ``ids_col``, including added tokens.

        A null list is treated as empty, and null or unknown ids are skipped. Invalid UTF-8, such as
        a truncated multi-byte character, is replaced with U+FFFD.
        """
        prepare_workers(df.sparkSession)
        tokenizer = df.sparkSession.sparkContext.broadcast(self)

        def decode(id_lists: pa.Array) -> pa.Array:
            return tokenizer.value.decode_batch(id_lists)

        return df.withColumn(output_col, arrow_udf(decode, "string")(ids_col))

    def round_trip(self, docs: DataFrame, packed: bool = False) -> DataFrame:
        """Add ``ids`` and ``decoded`` using one worker per task, where chained UDFs would use two.

        If ``packed`` is set, ids are little-endian unsigned 32-bit integers instead of a list.
        Existing columns with either name are replaced.
        """
        prepare_workers(docs.sparkSession)
        tokenizer = docs.sparkSession.sparkContext.broadcast(self)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            encoded = tokenizer.value.encode_batch(texts)
            decoded = tokenizer.value.decode_batch(build_id_lists(*encoded))
            return pa.StructArray.from_arrays(
                [build_id_lists(*encoded, packed), decoded], ["ids", "decoded"]
            )

        result = arrow_udf(encode_and_decode, f"ids {id_type(packed)}, decoded string")(
            sanitize_text()
        )
        return docs.withColumns({"ids": result["ids"], "decoded": result["decoded"]})

    def encode_batch(self, texts: pa.Array) -> Encoded:
        return self._encoder.encode(texts)

    def decode_batch(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self.spellings) - 1
        data, offsets = flatten(
            self.spellings.take(np.where(ids < 0, unknown_id, ids.clip(max=unknown_id)))
        )
        texts = unflatten(
            data,
            offsets[
                counts_to_offsets(
                    pc.list_value_length(id_lists).fill_null(0).to_numpy()
                )
            ],
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    @cached_property
    def _encoder(self) -> ChunkedEncoder:
        definition = json.loads(self._definition)
        vocabulary = definition["model"]["vocab"]
        merges = Merges(vocabulary, definition["model"]["merges"])
        added_tokens = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        added_pattern = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        split_on_added_tokens = re.compile(f"({added_pattern or '(?!)'})").split
        byte_to_id = {byte: vocabulary[char] for char, byte in _CHAR_TO_BYTE.items()}

        def encode_uncached(chunks: pa.Array) -> Encoded:
            ids, offsets = array("i"), [0]
            for chunk in chunks.to_numpy(zero_copy_only=False):
                for piece in split_on_added_tokens(chunk):
                    if piece in added_tokens:
                        ids.append(added_tokens[piece])
                        continue
                    for word in _words(piece):
                        ids.fromlist(merges.apply([byte_to_id[byte] for byte in word]))
                offsets.append(len(ids))
            return np.array(ids, np.int32), np.array(offsets)

        return ChunkedEncoder(encode_uncached, added_tokens)

    @cached_property
    def spellings(self) -> pa.Array:
        """Token bytes indexed by id, with a trailing empty entry for unknown ids."""
        definition = json.loads(self._definition)
        added = {
            token["id"]: token["content"].encode()
            for token in definition["added_tokens"]
        }
        id_to_bytes = added | {
            token_id: _token_to_bytes(token)
            for token, token_id in definition["model"]["vocab"].items()
            if token_id not in added
        }
        return pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        )


def _words(text: str) -> Iterator[bytes]:
    if not _UNICODE_VERSION_SENSITIVE.search(text):
        return map(str.encode, _WORD.findall(text))
    return (
        _token_to_bytes(word)
        for word, _ in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    )


def _token_to_bytes(token: str) -> bytes:
    return bytes(_CHAR_TO_BYTE[char] for char in token)


def _check_supported(definition: dict) -> None:
    """Raise ``ValueError`` if this implementation cannot reproduce the tokenizer's ids."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    problems = {
        "another model than BPE": model.get("type") != "BPE",
        "a normalizer": definition.get("normalizer"),
        "another pre-tokenizer than ByteLevel": pre_tokenizer.get("type")
        != "ByteLevel",
        "a prefix space": pre_tokenizer.get("add_prefix_space"),
        "no word pattern": not pre_tokenizer.get("use_regex", True),
        "added tokens that hold or take in white space": any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"\s", token["content"])
            for token in definition["added_tokens"]
        ),
        **{option: model.get(option) for option in options},
    }
    if found := [problem for problem, present in problems.items() if present]:
        raise ValueError(
            f"not a plain byte-level BPE tokenizer: it has {', '.join(found)}"
        )
