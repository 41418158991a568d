"""Token alignment between two tokenizers, A and B, applied to the same text.

Both receive the text prefixed with one space. Their shared token boundaries (byte offsets) split
the two sequences into groups that decode to the same bytes. A group's last A and B tokens end at
the same offset and form its link.

A text has no tokens, groups or links if it is null or empty, or if it does not round-trip exactly
through both tokenizers, for example when one normalises a character.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pesoledger.llm.chunks import Encoded, build_id_lists
from pesoledger.llm.texts import unflatten, flatten, counts_to_offsets
from pesoledger.llm.workers import apply_text_udf, prepare_workers


class Tokenizer(Protocol):
    """Tokenizer interface required for alignment; ``spellings`` maps each token id to its bytes."""

    spellings: pa.Array

    def encode_batch(self, texts: pa.Array) -> Encoded: ...


class Tokens(NamedTuple):
    """One tokenizer's ids for a batch, per-text offsets, and each group's last token index."""

    ids: np.ndarray
    offsets: np.ndarray
    closing: np.ndarray


class Alignment(NamedTuple):
    """Both tokenizations of a batch, and the per-text offsets into its groups."""

    a: Tokens
    b: Tokens
    offsets: np.ndarray


@dataclass(frozen=True)
class Aligner:
    """Aligns the output of two tokenizers."""

    a: Tokenizer
    b: Tokenizer

    def align(self, docs: DataFrame, output_col: str = "alignment") -> DataFrame:
        """Add a struct of ``a_ids``, ``b_ids``, and each group's ``a_sizes`` and ``b_sizes``.

        Each row, including duplicates, is aligned in full and independently; text without tokens
        gets empty arrays. An existing ``output_col`` is overwritten; other columns pass through.
        """
        prepare_workers(docs.sparkSession)
        broadcast_aligner = docs.sparkSession.sparkContext.broadcast(self)

        def align_to_struct(texts: pa.Array) -> pa.Array:
            a, b, offsets = broadcast_aligner.value.align_batch(texts)
            fields = {
                "a_ids": build_id_lists(a.ids, a.offsets),
                "b_ids": build_id_lists(b.ids, b.offsets),
                "a_sizes": build_id_lists(_group_sizes(a), offsets),
                "b_sizes": build_id_lists(_group_sizes(b), offsets),
            }
            return pa.record_batch(fields).to_struct_array()

        schema = (
            "a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>"
        )
        return docs.withColumn(
            output_col, apply_text_udf(docs.sparkSession, align_to_struct, schema)
        )

    def align_batch(self, texts: pa.Array) -> Alignment:
        empty, space = (pa.scalar(value, texts.type) for value in ("", " "))
        prefixed = pc.binary_join_element_wise(empty, texts, space)
        is_alignable = pc.binary_length(texts).to_numpy() > 0
        encodings = []
        for tokenizer in (self.a, self.b):
            ids, offsets = tokenizer.encode_batch(prefixed)
            data, byte_offsets = flatten(tokenizer.spellings.take(ids))
            round_trips = pc.equal(
                unflatten(data, byte_offsets[offsets]), prefixed.cast(pa.large_binary())
            )
            is_alignable &= round_trips.to_numpy(zero_copy_only=False)
            encodings.append((ids, np.diff(offsets), np.diff(byte_offsets)))

        # After filtering out unalignable texts, both token sequences decode to identical bytes.
        filtered, end_offsets = [], []
        for ids, token_counts, byte_lengths in encodings:
            token_mask = np.repeat(is_alignable, token_counts)
            filtered.append(
                (ids[token_mask], counts_to_offsets(token_counts * is_alignable))
            )
            end_offsets.append(np.cumsum(byte_lengths[token_mask]))
        boundary_counts = np.zeros(end_offsets[0].max(initial=0) + 1, np.uint8)
        for side in end_offsets:
            boundary_counts[side] += 1
        a, b = (
            Tokens(*side, np.flatnonzero(boundary_counts[ends] == 2))
            for side, ends in zip(filtered, end_offsets)
        )
        return Alignment(a, b, np.searchsorted(a.closing, a.offsets))

    def written(self, alignment: Alignment) -> pa.Array:
        """Serialize each text's groups as ``a1,a2|b1;a3|b2,b3``, using decimal token ids."""
        a, b, _ = alignment
        sizes = np.column_stack([_group_sizes(a), _group_sizes(b)]).ravel()
        from_a = np.repeat(np.tile([True, False], len(a.closing)), sizes)
        ids = np.empty(len(from_a), np.int32)
        ids[np.flatnonzero(from_a)], ids[np.flatnonzero(~from_a)] = a.ids, b.ids
        data, byte_offsets = flatten(self._numerals.take(ids))
        data = data.copy()
        delimiter_positions = byte_offsets[np.cumsum(sizes)] - 1
        data[delimiter_positions[::2]], data[delimiter_positions[1::2]] = b"|;"
        return pc.ascii_rtrim(
            unflatten(data, byte_offsets[a.offsets + b.offsets]).view(
                pa.large_string()
            ),
            ";",
        )

    @cached_property
    def _numerals(self) -> pa.Array:
        ids = range(max(len(self.a.spellings), len(self.b.spellings)))
        return pa.array([f"{token_id}," for token_id in ids], pa.large_string())


def _group_sizes(tokens: Tokens) -> np.ndarray:
    return np.diff(tokens.closing, prepend=-1)
