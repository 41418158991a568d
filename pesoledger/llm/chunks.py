"""Tokenize texts in cached word-sized chunks, so repeated words are only tokenized once."""

import os
import string
from collections.abc import Callable, Collection
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pesoledger.llm.texts import (
    WHITESPACE,
    unflatten,
    flatten,
    counts_to_offsets,
    concat_ranges,
)

# Flattened token ids for a batch of texts, and the offsets that delimit each text.
Encoded = tuple[np.ndarray, np.ndarray]

# Size limit for each worker's cache of encoded chunks.
MAX_REMEMBERED_BYTES = 48 * 2**20

# Split off common trailing punctuation so that "word" and "word," share a cache entry.
_TRAILING_PUNCTUATION = ".,;:!?"

# Lead bytes of non-ASCII whitespace and of separator control characters.
_OTHER_SPACE_LEAD_BYTES = b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3"

# The pre-tokenizer of word-level BPE vocabularies, which drops all whitespace, and the normalisers
# that, when followed by it, give the same result on a full text as on its chunks.
_WORD_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_LOCAL_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

_CHUNK_BATCH_SIZE = 2**20
_CACHE_SCHEMA = pa.schema({"chunk": pa.large_string(), "ids": pa.list_(pa.int32())})


def tokenizer_path(file: str, folder: str | None = None) -> Path:
    """Resolve a tokenizer file relative to ``folder``, which defaults to ``$TOKENIZER_DIR``.

    The file is only read on the driver. ``folder`` is ignored for absolute paths.
    """
    return Path(
        "" if Path(file).is_absolute() else folder or os.environ["TOKENIZER_DIR"], file
    )


def read_tokenizer(file: str, folder: str | None = None) -> str:
    return tokenizer_path(file, folder).read_text(encoding="utf-8")


def supports_chunking(definition: dict) -> bool:
    """Return whether every ``ChunkedEncoder`` split point is known to be a token boundary."""

    def get_steps(stage: str, list_key: str) -> list[dict]:
        step = definition.get(stage)
        return step.get(list_key, [step]) if step else []

    def is_byte_level(step: dict) -> bool:
        return step["type"] == "ByteLevel" and not step["add_prefix_space"]

    normalisers = get_steps("normalizer", "normalizers")
    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    if not pre_tokenizers or not all(map(is_byte_level, pre_tokenizers[1:])):
        return False
    if pre_tokenizers[0] == _WORD_SPLITTER:
        splits_match = all(step in _LOCAL_NORMALISERS for step in normalisers)
    else:
        splits_match = is_byte_level(pre_tokenizers[0]) and pre_tokenizers[0].get(
            "use_regex", True
        )
        splits_match &= not normalisers
    may_span_chunks = (
        any(token[option] for option in ("lstrip", "rstrip", "single_word"))
        or (token["normalized"] and normalisers)
        or any(map(str.isspace, token["content"]))
        for token in definition["added_tokens"]
    )
    return (
        splits_match
        and not any(may_span_chunks)
        and not definition["model"].get("dropout")
    )


def build_id_lists(
    ids: np.ndarray, offsets: np.ndarray, packed: bool = False
) -> pa.Array:
    """Return each text's ids as a list or, if ``packed``, as little-endian uint32 bytes."""
    if packed:
        return unflatten(ids.astype("<u4").view(np.uint8), 4 * offsets).cast(
            pa.binary()
        )
    return pa.ListArray.from_arrays(offsets, ids.astype(np.int32, copy=False))


def id_type(packed: bool) -> str:
    """Return the Spark type of the ``build_id_lists`` output."""
    return "binary" if packed else "array<int>"


class ChunkedEncoder:
    """Splits texts into roughly word-sized chunks and calls ``encode_uncached`` on cache misses.

    Texts are split before the last whitespace character between words, and between an ASCII letter
    and trailing punctuation. The ids match those of the full text as long as no token spans a
    split. Whitespace before a ``reserved`` string is not split, because tokenizers extract those
    strings first and then treat the whitespace as the end of a text.
    """

    def __init__(
        self, encode_uncached: Callable[[pa.Array], Encoded], reserved: Collection[str]
    ) -> None:
        def byte_mask(values: Collection[int]) -> np.ndarray:
            return np.isin(np.arange(256), list(values))

        self._encode_new = encode_uncached
        self._is_blank = byte_mask(WHITESPACE)
        self._is_letter = byte_mask(string.ascii_letters.encode())
        self._is_mark = byte_mask(
            [
                ord(char)
                for char in _TRAILING_PUNCTUATION
                if char not in "".join(reserved)
            ]
        )
        reserved_leads = [text.encode()[0] for text in reserved]
        self._begins_word = ~byte_mask(
            [*WHITESPACE, *_OTHER_SPACE_LEAD_BYTES, *reserved_leads]
        )
        self._known = _CACHE_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> Encoded:
        data, text_offsets = flatten(texts)
        splits = self._cuts(data, text_offsets)
        positions = np.searchsorted(splits, text_offsets)
        chunks = unflatten(data, np.insert(splits, positions, text_offsets)).view(
            pa.large_string()
        )
        batches = pairwise(range(0, len(chunks) + _CHUNK_BATCH_SIZE, _CHUNK_BATCH_SIZE))
        ids, counts = zip(
            *(self._encode_chunks(chunks[start:stop]) for start, stop in batches)
        )
        offsets = counts_to_offsets(np.concatenate(counts))
        return np.concatenate(ids), offsets[positions + np.arange(len(positions))]

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero(data[1:-1] < ord("A")) + 1
        before = data[candidates - 1]
        current = data[candidates]
        after = data[candidates + 1]
        ends_text = np.isin(candidates + 1, text_offsets, kind="table")
        before_word = self._is_blank[current] & self._begins_word[after] & ~ends_text
        return candidates[
            before_word | (self._is_mark[current] & self._is_letter[before])
        ]

    def _encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count of each chunk."""
        dict_encoded = chunks.dictionary_encode()
        positions = pc.index_in(self._known["chunk"], dict_encoded.dictionary)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(dict_encoded.dictionary)), hits)
        cached = self._known["ids"].filter(positions.is_valid())
        id_lists = pa.concat_arrays(
            [*cached.chunks, self._learn(dict_encoded.dictionary.take(misses))]
        )

        code_to_list = np.empty(len(id_lists), np.int64)
        code_to_list[np.concatenate([hits, misses])] = np.arange(len(id_lists))
        indices = code_to_list[dict_encoded.indices.to_numpy()]
        offsets = id_lists.offsets.to_numpy()
        counts = np.diff(offsets)[indices]
        return (
            id_lists.values.to_numpy()[concat_ranges(offsets[indices], counts)],
            counts,
        )

    def _learn(self, chunks: pa.Array) -> pa.Array:
        id_lists = build_id_lists(*self._encode_new(chunks))
        batches = [
            *self._known.to_batches(),
            pa.record_batch([chunks, id_lists], _CACHE_SCHEMA),
        ]
        if sum(batch.nbytes for batch in batches) > MAX_REMEMBERED_BYTES:
            # Evict the newer half, since common words tend to be cached first.
            batches = batches[: len(batches) // 2]
        self._known = pa.Table.from_batches(batches, _CACHE_SCHEMA)
        return id_lists
