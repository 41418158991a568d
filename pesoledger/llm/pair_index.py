"""An inverted index from aligned token id pairs to the documents that contain them.

A link is one occurrence of a pair. Each task groups its documents into blocks and assigns each
document a slot in its block. A posting is keyed by pair and block, and stores per-document link
counts as bit planes: plane k is a bitmap of the slots whose count has bit k set. The popcount of
the OR of the planes is therefore the pair's document count, and the sum of their popcounts,
weighted by powers of two, is its link count.

Only these counts are shuffled, never the postings, so a pair that occurs in every document causes
no skew. The corpus-wide counts are then joined back to the postings and aggregated per document.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property, partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pesoledger.llm.alignment import Aligner, Alignment
from pesoledger.llm.bitmaps import CAPACITY, Bitmaps
from pesoledger.llm.texts import (
    counts_to_offsets,
    parent_indices,
    iter_slices,
    segment_sums,
)
from pesoledger.llm.workers import prepare_workers, sanitize_text
from pesoledger.sources.scratch import materialise

# A block is flushed once it has this many distinct (document, pair) entries.
BLOCK_ENTRIES = 2**20

_SLICE_BYTES = 2**19

# A pair is packed into one integer, with this many low bits for the B id.
_ID_BITS = 21

# Documents and postings are written in a single pass, as two row types in the same table.
_INDEX_SCHEMA = """block long, slot int, n_a long, n_b long, n_groups long, groups string,
    a_id int, b_id int, planes array<binary>"""
_POSTING_COLUMNS = ("a_id", "b_id", "planes")
_SCORE_COLUMNS = ("n_links", "n_best", "count_sum")


class PairIndex:
    """A persisted index of corpus alignments. Every input row is a document, even a duplicate."""

    def __init__(self, index_df: DataFrame) -> None:
        prepare_workers(index_df.sparkSession)
        self._documents = index_df.where(col("slot").isNotNull()).drop(
            *_POSTING_COLUMNS
        )
        self._postings = index_df.where(col("slot").isNull()).select(
            "block", *_POSTING_COLUMNS
        )

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        aligner: Aligner,
        *,
        keep: Sequence[Column | str] = (),
        folder: str | None = None,
        block_entries: int = BLOCK_ENTRIES,
    ) -> Self:
        """Align and index the full ``text`` of every document.

        The index is written to ``folder``, which must not exist yet. Without a folder, it lasts
        only for this Spark application.

        ``keep`` lists extra per-document columns to store, derived from ``groups``, the alignment
        groups formatted as ``a1,a2|b1;a3|b2,b3``. Only ``doc_id``, which may be null or duplicated,
        and ``text`` are read. ``block_entries`` does not affect the results.
        """
        spark = docs.sparkSession
        prepare_workers(spark)
        texts = docs.select("doc_id", sanitize_text().alias("text"))
        schema = StructType(
            [texts.schema["doc_id"], *StructType.fromDDL(_INDEX_SCHEMA)]
        ).toNullable()
        aligner_bc = spark.sparkContext.broadcast(aligner)
        index_df = texts.mapInArrow(
            partial(_index, aligner_bc, to_arrow_schema(schema), block_entries), schema
        )
        index_df = index_df.select(*index_df.drop("groups").columns, *keep)
        if folder is None:
            return cls(materialise(index_df))
        index_df.write.parquet(folder)
        return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        return cls(spark.read.parquet(folder))

    @cached_property
    def pairs(self) -> DataFrame:
        """The ``links`` and ``documents`` counts for each aligned (``a_id``, ``b_id``) pair.

        ``best`` flags the pairs with the most links for their B id, including ties. These pairs
        define the mapping from B to A.
        """
        block_counts = self._postings.mapInArrow(
            _count, "a_id int, b_id int, links long, documents long"
        )
        totals = block_counts.groupBy("a_id", "b_id").agg(
            F.sum("links").alias("links"), F.sum("documents").alias("documents")
        )
        max_links = F.max("links").over(Window.partitionBy("b_id"))
        return materialise(totals.withColumn("best", col("links") == max_links))

    def scores(self) -> DataFrame:
        """Return token, group and link counts and link frequency scores for each document.

        ``n_best`` counts the links whose pair is flagged ``best``, and ``count_sum`` sums each
        link's corpus-wide count. A text without tokens gets zeros; an empty corpus returns no rows.
        """
        # When two tokens end at the same offset, one is a suffix of the other. So regardless of
        # corpus size, there are at most two pairs per vocabulary byte: a few MB to broadcast.
        joined = self._postings.join(broadcast(self.pairs), ["a_id", "b_id"])
        partial_scores = joined.select("block", "planes", "links", "best").mapInArrow(
            _score_documents,
            f"block long, slot long, {', '.join(f'{name} long' for name in _SCORE_COLUMNS)}",
        )
        totals = partial_scores.groupBy("block", "slot").agg(
            *(F.sum(name).alias(name) for name in _SCORE_COLUMNS)
        )
        base_columns = ["doc_id", "n_a", "n_b", "n_groups"]
        return self._documents.join(totals, ["block", "slot"], "left").select(
            *base_columns,
            *(zeroifnull(name).alias(name) for name in _SCORE_COLUMNS),
            *self._documents.drop("block", "slot", *base_columns).columns,
        )

    def documents_with(self, condition: Column) -> DataFrame:
        """Return the ids of documents with a link whose ``a_id`` and ``b_id`` match the filter."""
        matches = self._postings.where(condition).mapInArrow(
            _find_matching_documents, "block long, slot long"
        )
        return self._documents.join(matches, ["block", "slot"], "left_semi").select(
            "doc_id"
        )


class _Block:
    """Accumulates link counts per (document, pair) for one block of documents."""

    def __init__(self, number: int) -> None:
        self.number = number
        self.documents = 0
        self.entries = 0
        self._keys = [np.empty(0, np.int64)]
        self._counts = [np.empty(0, np.int64)]

    def add(self, alignment: Alignment) -> np.ndarray:
        """Add the links from a batch of documents and return the documents' slots."""
        a, b, offsets = alignment
        slots = np.arange(self.documents, self.documents + len(offsets) - 1)
        pairs = (a.ids[a.closing].astype(np.int64) << _ID_BITS) | b.ids[b.closing]
        links = pairs * CAPACITY + np.repeat(slots, np.diff(offsets))
        keys, counts = np.unique(links, return_counts=True)
        self._keys.append(keys)
        self._counts.append(counts)
        self.documents, self.entries = self.documents + len(slots), self.entries + len(
            keys
        )
        return slots

    def postings(self) -> dict:
        keys = np.concatenate(self._keys)
        counts = np.concatenate(self._counts)
        pairs, pair_indices = np.unique(keys // CAPACITY, return_inverse=True)
        max_counts = np.zeros(len(pairs), np.int64)
        np.maximum.at(max_counts, pair_indices, counts)
        plane_offsets = counts_to_offsets(np.frexp(max_counts)[1])
        planes, slots = [], []
        for bit in range(int(max_counts.max(initial=1)).bit_length()):
            set_indices = np.flatnonzero(counts & (1 << bit))
            planes.append(plane_offsets[pair_indices[set_indices]] + bit)
            slots.append(keys[set_indices] % CAPACITY)
        bitmaps = Bitmaps.of(
            np.concatenate(planes), np.concatenate(slots), plane_offsets[-1]
        )
        return {
            "a_id": pairs >> _ID_BITS,
            "b_id": pairs % 2**_ID_BITS,
            "planes": pa.ListArray.from_arrays(plane_offsets, bitmaps.to_arrow()),
        }


def _index(
    aligner: Broadcast,
    layout: pa.Schema,
    block_entries: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def make_batch(**columns: object) -> pa.RecordBatch:
        num_rows = len(next(iter(columns.values())))
        columns["block"] = np.full(num_rows, block.number)
        arrays = [
            columns.get(field.name, pa.nulls(num_rows, field.type)) for field in layout
        ]
        return pa.record_batch(arrays, layout)

    block = _Block(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
            texts = batch["text"][row_slice]
            if (
                block.entries >= block_entries
                or block.documents + len(texts) > CAPACITY
            ):
                yield make_batch(**block.postings())
                block = _Block(block.number + 1)
            alignment = aligner.value.align_batch(texts)
            yield make_batch(
                doc_id=batch["doc_id"][row_slice],
                slot=block.add(alignment),
                n_a=np.diff(alignment.a.offsets),
                n_b=np.diff(alignment.b.offsets),
                n_groups=np.diff(alignment.offsets),
                groups=aligner.value.written(alignment),
            )
    yield make_batch(**block.postings())


def _unpack_bit_planes(
    postings: pa.RecordBatch,
) -> tuple[Bitmaps, np.ndarray, np.ndarray]:
    """Return the flattened bit planes, per-posting offsets and each plane's power-of-two weight."""
    offsets = counts_to_offsets(postings["planes"].value_lengths().to_numpy())
    weights = 1 << (np.arange(offsets[-1]) - offsets[parent_indices(offsets)])
    return Bitmaps.from_arrow(postings["planes"].flatten()), offsets, weights


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for postings in batches:
        planes, offsets, weights = _unpack_bit_planes(postings)
        yield pa.record_batch(
            {
                "a_id": postings["a_id"],
                "b_id": postings["b_id"],
                "links": segment_sums(planes.popcounts() * weights, offsets),
                "documents": planes.merged(
                    parent_indices(offsets), len(postings)
                ).popcounts(),
            }
        )


def _group_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Group consecutive postings by block. A block's postings are written contiguously."""
    for postings in batches:
        blocks = postings["block"].to_numpy()
        starts = np.flatnonzero(np.diff(blocks, prepend=-1))
        for start, stop in zip(starts, [*starts[1:], len(blocks)]):
            yield blocks[start], postings[start:stop]


def _score_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, postings in _group_by_block(batches):
        planes, offsets, weights = _unpack_bit_planes(postings)
        plane_indices, slots = planes.members()
        is_best, links = (
            postings[name].to_numpy(zero_copy_only=False)[parent_indices(offsets)]
            for name in ("best", "links")
        )
        totals = np.zeros((len(_SCORE_COLUMNS), slots.max() + 1), np.int64)
        for total, plane_scores in zip(
            totals, (weights, weights * is_best, weights * links)
        ):
            np.add.at(total, slots, plane_scores[plane_indices])
        linked_slots = np.flatnonzero(totals[0])
        yield pa.record_batch(
            [np.full(len(linked_slots), block), linked_slots, *totals[:, linked_slots]],
            ["block", "slot", *_SCORE_COLUMNS],
        )


def _find_matching_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block, postings in _group_by_block(batches):
        planes, offsets, _ = _unpack_bit_planes(postings)
        _, slots = planes.merged(np.zeros(offsets[-1], np.int64), 1).members()
        yield pa.record_batch({"block": np.full(len(slots), block), "slot": slots})
