"""Corpus pipeline: language ID, quality filtering, near-deduplication, decontamination, then BPE.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
corpus tables. All but the last filter their input, leaving rows and any extra columns unchanged.
Stages that train a model do so on their own input. Empty input produces empty output.
"""

import hashlib
import inspect
import warnings
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

import pesoledger
from pesoledger.llm.bpe import ByteBpe
from pesoledger.llm.chunks import read_tokenizer
from pesoledger.llm.corpus import read_table
from pesoledger.llm.decontamination import drop_leaks
from pesoledger.llm.language import LanguageModel
from pesoledger.llm.quality import QualityModel
from pesoledger.llm.queries import BYTE_TOKENIZER
from pesoledger.llm.simhash import drop_near_duplicates
from pesoledger.llm.workers import sanitize_text
from pesoledger.sources.extracts import extract_digest
from pesoledger.sources.files import HadoopFileSystem
from pesoledger.sources.scratch import new_scratch_folder
from pesoledger.sources.tables import StoredTable

# If ``LanguageModel.save`` has written this file next to the tables, training is skipped.
LANGUAGE_MODEL = "language_model.npz"


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or are not confidently in a known language.

    Known languages come from a saved model if present, otherwise from the ``lang`` column. Rows
    with a null ``lang`` are classified by their text like any other, and duplicates are kept. If
    there are no known languages, warn and keep every text that contains a letter.
    """
    model_path = f"{sf_dir}/{LANGUAGE_MODEL}"
    model_exists = HadoopFileSystem(spark, model_path).exists(model_path)
    model = (
        LanguageModel.load(spark, model_path)
        if model_exists
        else LanguageModel.train(docs)
    )
    if model.languages:
        return model.keep_identified(docs)
    if not docs.isEmpty():
        warnings.warn(
            f"languages are not checked: lang is all null and there is no {model_path}"
        )
    return docs.filter(col("text").rlike(r"\p{L}"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank texts and those that a classifier trained on ``labels`` rates as low quality."""
    return QualityModel.train(docs, read_table(spark, sf_dir, "labels")).keep_good(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing 80% of a ``benchmark`` item; texts without words are kept."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``ids``, ``n_tokens`` and ``decodes``.

    ``decodes`` is true if the ids round-trip to the text. Null or empty text produces no ids.
    """
    tokenizer = ByteBpe.load(BYTE_TOKENIZER)
    return tokenizer.round_trip(docs).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        (col("decoded") == sanitize_text()).alias("decodes"),
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, *, work_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, checkpointing each stage's output to Parquet.

    With ``work_dir``, checkpoints persist there, and a later run reuses one if the input files and
    parameters of that stage and all upstream stages are unchanged. Otherwise they are written to
    ``spark.checkpoint.dir``: each is deleted once the next is written, and the last when the
    application exits.
    """
    checkpoint_dir = work_dir or new_scratch_folder(spark)
    fs = HadoopFileSystem(spark, checkpoint_dir)
    previous_dir = None
    fingerprint = (
        f"{pesoledger.__version__} {extract_digest(spark, sf_dir, 'documents')}"
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        hash_inputs = [
            fingerprint,
            inspect.getsource(stage),
            _get_extra_input_signature(spark, sf_dir, stage),
        ]
        fingerprint = hashlib.sha256(repr(hash_inputs).encode()).hexdigest()
        table = StoredTable(spark, f"{checkpoint_dir}/{name}")
        if table.version.origin != fingerprint:
            stage_df = stage(spark, docs, sf_dir)
            table.commit(
                table.draft_from(
                    stage_df.write.parquet, stage_df.schema, origin=fingerprint
                )
            )
        docs = table.read()
        if not work_dir:
            fs.remove_at_exit(checkpoint_dir)
            if previous_dir:
                fs.remove(previous_dir)
            previous_dir = table.folder
    return docs


def _get_extra_input_signature(
    spark: SparkSession, sf_dir: str, stage: Callable
) -> object:
    """Return a signature of the files a stage reads besides the previous stage's output."""
    if stage is keep_identified_languages:
        model_path = f"{sf_dir}/{LANGUAGE_MODEL}"
        fs = HadoopFileSystem(spark, model_path)
        return fs.exists(model_path) and fs.stamp(model_path)
    if stage is encode_tokens:
        return read_tokenizer(BYTE_TOKENIZER)
    table_name = {keep_good_quality: "labels", drop_benchmark_leaks: "benchmark"}.get(
        stage
    )
    return table_name and extract_digest(spark, sf_dir, table_name)
