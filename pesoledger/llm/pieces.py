"""A SentencePiece model wrapper that exposes token ids and their byte sequences."""

import re
from array import array
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from pesoledger.llm.chunks import ChunkedEncoder, Encoded, tokenizer_path
from pesoledger.llm.texts import SPACE

# The marker SentencePiece uses to represent a space.
_SPACE_MARK = "▁"


class SentencePieceTokenizer:
    """Encodes texts that already start with the space the model prepends (its dummy prefix)."""

    def __init__(self, model: bytes) -> None:
        self._model = model

    @classmethod
    def load(cls, file: str, folder: str | None = None) -> Self:
        return cls(tokenizer_path(file, folder).read_bytes())

    def __getstate__(self) -> dict:
        return {"_model": self._model}

    def encode_batch(self, texts: pa.Array) -> Encoded:
        return (
            self._by_word.encode(texts) if self._by_word else self._encode_each(texts)
        )

    @cached_property
    def spellings(self) -> pa.Array:
        """The byte sequence of each token, indexed by token id."""

        def token_to_bytes(token_id: int) -> bytes:
            piece = self._processor.id_to_piece(token_id)
            if self._processor.is_byte(token_id):
                return bytes([int(piece.strip("<>"), 16)])
            return piece.replace(_SPACE_MARK, " ").encode()

        return pa.array(
            map(token_to_bytes, range(len(self._processor))), pa.large_binary()
        )

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _by_word(self) -> ChunkedEncoder | None:
        """The per-word encoder, or None if any piece extends from a word into the next space."""
        if any(map(re.compile(rb"[^ ] ").search, self.spellings.to_pylist())):
            return None
        return _LeadingSpaceEncoder(self._encode_each, reserved=())

    def _encode_each(self, texts: pa.Array) -> Encoded:
        ids, offsets = array("i"), [0]
        for text in texts.to_numpy(zero_copy_only=False):
            ids.fromlist(self._processor.encode(text[1:]))
            offsets.append(len(ids))
        return np.array(ids, np.int32), np.array(offsets)


class _LeadingSpaceEncoder(ChunkedEncoder):
    """Splits text into chunks of one word and its leading spaces.

    A single trailing space stays in the last chunk, as the model adds no prefix to an empty text.
    """

    def _cuts(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        is_space = data == SPACE
        split_points = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
        return split_points[~np.isin(split_points + 1, text_bounds, kind="table")]
