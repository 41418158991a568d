"""Store token ids as fixed-length sequences in Arrow stream files that a trainer can memory-map.

Documents are tokenized in ascending ``doc_id`` order, each terminated with an end token, and packed
contiguously into sequences. Each task writes one file and pads its last sequence. The columns are:

- ``input_ids``: a fixed-size list of 16-bit ids, or 32-bit ids for larger vocabularies;
- ``attention_mask``: a fixed-size list of bits, unset for padding;
- ``doc_ids`` and ``doc_ends``: the documents that end in the sequence and their exclusive end
  offsets. The end token cannot identify boundaries because it may also be an ordinary token.

Each task attempt writes to a unique file name, so a lost executor cannot corrupt committed output.
The manifest is written last and lists the files of successful attempts in order; a folder without
a manifest is incomplete.
"""

import json
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import accumulate, chain, pairwise
from typing import NamedTuple, Self
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from pesoledger.llm.chunks import (
    ChunkedEncoder,
    Encoded,
    build_id_lists,
    id_type,
    supports_chunking,
)
from pesoledger.llm.texts import counts_to_offsets
from pesoledger.llm.workers import prepare_workers, sanitize_text
from pesoledger.operators.sorting import sort_with_salt
from pesoledger.sources.files import HadoopFileSystem

MANIFEST = "manifest.json"

_PREFIX = "tokens-"
_FILE_ENTRY_SCHEMA = "name string, n_documents long, n_tokens long, n_sequences long"

# Tokenizing words in batches of this size takes half the time of one call per word.
_WORDS_PER_CALL = 256


class DocumentEncoder:
    """Encodes documents using a ``tokenizers`` JSON definition and appends an end token to each.

    With ``by_word``, each distinct word is encoded once, which is several times faster. This only
    applies if the definition guarantees identical ids; otherwise whole texts are encoded.
    """

    def __init__(self, definition: str, end_id: int, by_word: bool = True) -> None:
        if not 0 <= end_id < 2**31:
            raise ValueError(f"{end_id} is not a token id")
        self.definition, self.end_id = definition, end_id
        self.by_word = by_word and supports_chunking(json.loads(definition))
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        self.id_type = np.uint16 if max_id < 2**16 else np.uint32

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offset just past each text's end token."""
        ids, offsets = (
            self._chunked.encode(texts) if self.by_word else self._encode_each(texts)
        )
        terminated_ids = np.insert(ids.astype(self.id_type), offsets[1:], self.end_id)
        return terminated_ids, offsets[1:] + np.arange(1, len(offsets))

    def _encode_each(self, texts: pa.Array) -> Encoded:
        id_arrays = [
            np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, np.int32
            )
            for text in texts.to_pylist()
        ]
        return np.concatenate(id_arrays), counts_to_offsets(list(map(len, id_arrays)))

    def _encode_runs(self, chunks: pa.Array) -> Encoded:
        """Encode consecutive plain words in one call, then split the ids by character offset."""
        is_plain = pc.match_substring_regex(chunks, r"^[ \n]\pL[^\pZ\pC]*$").to_numpy(
            False
        )
        continues_run = is_plain & np.roll(is_plain, 1)
        continues_run[::_WORDS_PER_CALL] = False
        texts = chunks.to_numpy(False)
        char_offsets = counts_to_offsets(pc.utf8_length(chunks).to_numpy())
        ids, token_starts = array("i"), array("q")
        for run_start, run_end in pairwise(
            [*np.flatnonzero(~continues_run).tolist(), len(chunks)]
        ):
            encoding = self._tokenizer.encode(
                "".join(texts[run_start:run_end]), add_special_tokens=False
            )
            base_offset = int(char_offsets[run_start])
            ids.fromlist(encoding.ids)
            token_starts.fromlist(
                [base_offset + start for start, _ in encoding.offsets]
            )
        return np.array(ids, np.int32), np.searchsorted(token_starts, char_offsets)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.post_processor = None
        return tokenizer

    @cached_property
    def _chunked(self) -> ChunkedEncoder:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return ChunkedEncoder(
            self._encode_runs, [token.content for token in added_tokens]
        )


class FileEntry(NamedTuple):
    name: str
    n_documents: int
    n_tokens: int
    n_sequences: int


@dataclass(frozen=True)
class TokenFiles:
    """A committed set of token files in ``folder``, a URI accessible to both Spark and Arrow."""

    folder: str
    sequence_length: int
    files: list[FileEntry]

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        encoder: DocumentEncoder,
        sequence_length: int = 2048,
    ) -> Self:
        """Tokenize every row into a new folder, writing at most one file per shuffle partition.

        An empty text produces only the end token, and a long text spans as many sequences as
        needed. Rows with duplicate ids are all written, ordered by text hash, and null ids sort
        last. Empty input produces a manifest with no files.
        """
        if sequence_length < 1:
            raise ValueError(f"a sequence needs at least one id, not {sequence_length}")
        spark = docs.sparkSession
        fs = HadoopFileSystem(spark, folder)
        if fs.exists(folder):
            raise FileExistsError(folder)
        folder = fs.absolute(folder)
        prepare_workers(spark)
        broadcast_encoder = spark.sparkContext.broadcast(encoder)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if entry := _write_file(
                folder,
                _pack_sequences(batches, broadcast_encoder.value, sequence_length),
            ):
                yield pa.RecordBatch.from_pylist([entry._asdict()])

        input_df = docs.select(col("doc_id").cast("long"), "text")
        sorted_df = sort_with_salt(
            input_df, col("doc_id").asc_nulls_last(), xxhash64("text")
        )
        entries_df = sorted_df.withColumn("text", sanitize_text()).mapInArrow(
            write_partition, _FILE_ENTRY_SCHEMA
        )
        token_files = cls(
            folder,
            sequence_length,
            sorted(FileEntry(*row) for row in entries_df.collect()),
        )
        entries_by_name = {entry.name: entry._asdict() for entry in token_files.files}
        manifest = {
            "sequence_length": sequence_length,
            "files": list(entries_by_name.values()),
        }
        fs.create_json(f"{folder}/{MANIFEST}", manifest)
        # The folder was new, so any unlisted token file is from a failed task attempt of this job.
        for name in fs.names_in(folder):
            if name.startswith(_PREFIX) and name not in entries_by_name:
                fs.remove(f"{folder}/{name}")
        return token_files

    @classmethod
    def open(cls, folder: str) -> Self:
        """Load the manifest from an absolute path or URI. Does not require a Spark session."""
        fs, path = _resolve_filesystem(f"{folder}/{MANIFEST}")
        with fs.open_input_stream(path) as stream:
            manifest = json.load(stream)
        files = [FileEntry(**entry) for entry in manifest["files"]]
        return cls(folder, manifest["sequence_length"], files)

    def documents(self, spark: SparkSession, packed: bool = False) -> DataFrame:
        """Read each document back as ``doc_id``, ``start`` and ``ids``, including the end token.

        ``start`` is the document's global token offset, excluding padding. With ``packed``, the ids
        are encoded as little-endian unsigned 32-bit integers instead of a list.
        """
        prepare_workers(spark)
        starts = accumulate((entry.n_tokens for entry in self.files), initial=0)
        file_offsets = [
            (f"{self.folder}/{entry.name}", start)
            for entry, start in zip(self.files, starts)
        ]
        broadcast_files = spark.sparkContext.broadcast(file_offsets)

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for file_index in chain.from_iterable(
                batch["id"].to_pylist() for batch in batches
            ):
                yield from _unpack_sequences(*broadcast_files.value[file_index], packed)

        file_indices_df = spark.range(
            0, len(file_offsets), numPartitions=max(len(file_offsets), 1)
        )
        return file_indices_df.mapInArrow(
            read_files, f"doc_id long, start long, ids {id_type(packed)}"
        )


class SequenceDataset:
    """A random-access training dataset over the sequences in token files.

    Each item is a NumPy array of token ids and an Arrow attention mask. For locally mounted files,
    both are views of the memory-mapped file; remote files are fetched in full on first access.
    """

    def __init__(self, files: TokenFiles, max_open_files: int = 64) -> None:
        self._files = files
        self._firsts = list(
            accumulate((entry.n_sequences for entry in files.files), initial=0)
        )
        self._table = lru_cache(max_open_files)(self._map)

    def __len__(self) -> int:
        return self._firsts[-1]

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        index = range(len(self))[index]
        file_index = bisect_right(self._firsts, index) - 1
        table = self._table(file_index)
        row = index - self._firsts[file_index]
        return (
            table["input_ids"][row].values.to_numpy(),
            table["attention_mask"][row].values,
        )

    def _map(self, file_index: int) -> pa.Table:
        with _open_stream(
            f"{self._files.folder}/{self._files.files[file_index].name}"
        ) as stream:
            return stream.read_all()


@dataclass(frozen=True)
class _TokenRun:
    """A run of token ids, with the documents that end in it and their exclusive end offsets."""

    ids: np.ndarray
    doc_ids: pa.Array
    ends: np.ndarray

    def followed_by(self, other: Self) -> Self:
        return _TokenRun(
            np.concatenate([self.ids, other.ids]),
            pa.concat_arrays([self.doc_ids, other.doc_ids]),
            np.concatenate([self.ends, other.ends + len(self.ids)]),
        )

    def split(self, offset: int) -> tuple[Self, Self]:
        n_complete = int(np.searchsorted(self.ends, offset, "right"))
        return (
            _TokenRun(
                self.ids[:offset], self.doc_ids[:n_complete], self.ends[:n_complete]
            ),
            _TokenRun(
                self.ids[offset:],
                self.doc_ids[n_complete:],
                self.ends[n_complete:] - offset,
            ),
        )

    def as_sequences(self, length: int) -> pa.RecordBatch:
        padding = (0, -len(self.ids) % length)
        ids = np.pad(self.ids, padding)
        mask = np.pad(np.ones(len(self.ids), bool), padding)
        list_offsets = np.searchsorted(
            self.ends, np.arange(0, len(ids) + 1, length), "right"
        )
        ends = ((self.ends - 1) % length + 1).astype(np.int32)
        columns = {
            "input_ids": pa.FixedSizeListArray.from_arrays(ids, length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, length),
            "doc_ids": pa.ListArray.from_arrays(list_offsets, self.doc_ids),
            "doc_ends": pa.ListArray.from_arrays(list_offsets, ends),
        }
        return pa.record_batch(columns)

    @classmethod
    def of_sequences(cls, batch: pa.RecordBatch) -> Self:
        length = batch["input_ids"].type.list_size
        ends = batch["doc_ends"]
        n_tokens = batch["attention_mask"].flatten().true_count
        return cls(
            batch["input_ids"].flatten().to_numpy()[:n_tokens],
            batch["doc_ids"].flatten(),
            ends.value_parent_indices().to_numpy() * length + ends.flatten().to_numpy(),
        )


def _pack_sequences(
    batches: Iterator[pa.RecordBatch], encoder: DocumentEncoder, length: int
) -> Iterator[pa.RecordBatch]:
    remainder = None
    for batch in batches:
        ids, ends = encoder.encode(batch["text"])
        run = _TokenRun(ids, batch["doc_id"], ends)
        run = remainder.followed_by(run) if remainder else run
        complete, remainder = run.split(len(run.ids) // length * length)
        if len(complete.ids):
            yield complete.as_sequences(length)
    if remainder and len(remainder.ids):
        yield remainder.as_sequences(length)


def _unpack_sequences(
    location: str, start: int, packed: bool
) -> Iterator[pa.RecordBatch]:
    remainder = None
    with _open_stream(location) as stream:
        for run in map(_TokenRun.of_sequences, stream):
            run = remainder.followed_by(run) if remainder else run
            complete, remainder = run.split(run.ends.max(initial=0))
            offsets = np.concatenate([[0], complete.ends])
            ids = build_id_lists(complete.ids, offsets, packed)
            yield pa.record_batch(
                {"doc_id": complete.doc_ids, "start": start + offsets[:-1], "ids": ids}
            )
            start += len(complete.ids)


def _write_file(folder: str, sequences: Iterator[pa.RecordBatch]) -> FileEntry | None:
    if (first_batch := next(sequences, None)) is None:
        return None
    task = TaskContext.get()
    name = f"{_PREFIX}{task.partitionId():08d}-{task.taskAttemptId()}.arrows"
    fs, path = _resolve_filesystem(folder)
    fs.create_dir(path)
    n_documents = n_tokens = n_sequences = 0
    with (
        fs.open_output_stream(f"{path}/{name}") as sink,
        pa.ipc.new_stream(sink, first_batch.schema) as writer,
    ):
        for batch in chain([first_batch], sequences):
            writer.write_batch(batch)
            n_documents += len(batch["doc_ids"].flatten())
            n_tokens += batch["attention_mask"].flatten().true_count
            n_sequences += len(batch)
    return FileEntry(name, n_documents, n_tokens, n_sequences)


@contextmanager
def _open_stream(location: str) -> Iterator[pa.RecordBatchStreamReader]:
    fs, path = _resolve_filesystem(location)
    is_local = isinstance(fs, LocalFileSystem)
    with pa.memory_map(path) if is_local else fs.open_input_stream(path) as source:
        yield pa.ipc.open_stream(source)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style location (not percent-encoded) to an Arrow file system and path."""
    if location.startswith("/"):
        return LocalFileSystem(), location
    scheme, _, rest = location.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
