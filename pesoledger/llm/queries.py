"""Queries that run each operator with production parameters on its full table in ``data_dir``.

For operators that produce text or files, the output is read back and reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from pesoledger.llm.alignment import Aligner
from pesoledger.llm.bpe import ByteBpe
from pesoledger.llm.chat import (
    WindowBudget,
    build_chat_windows,
    extract_targets,
    parse_turns,
)
from pesoledger.llm.chunks import read_tokenizer
from pesoledger.llm.collocations import score_collocations, top_per_language
from pesoledger.llm.corpus import read_table
from pesoledger.llm.decontamination import find_leaks
from pesoledger.llm.embeddings import find_near_duplicate_vectors
from pesoledger.llm.language import LanguageModel
from pesoledger.llm.pair_index import PairIndex
from pesoledger.llm.phrases import find_frequent_phrases
from pesoledger.llm.pieces import SentencePieceTokenizer
from pesoledger.llm.ppm import PpmModel
from pesoledger.llm.quality import QualityModel
from pesoledger.llm.secret_scan import PATTERN_KINDS, SCORED_KINDS, find_secrets
from pesoledger.llm.sharding import SlotMap, record_size, with_positions
from pesoledger.llm.simhash import near_duplicate_groups
from pesoledger.llm.token_files import DocumentEncoder, TokenFiles
from pesoledger.llm.unigram import UnigramModel
from pesoledger.sources.files import HadoopFileSystem
from pesoledger.sources.scratch import materialise, new_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def is_held_out(folds: int) -> Column:
    """Flag one in ``folds`` documents for evaluation. Those with a null id are used for training."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(2)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find document/benchmark pairs where the document has 80% of the item's five-word shingles."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, items)


def code_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under PPM and under a unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    train_docs = docs.filter(~is_held_out(7))
    unigram = UnigramModel.train(train_docs)
    # Both models key their output by doc_id, so add a text hash to distinguish rows sharing an id.
    keyed = docs.withColumn(
        "doc_id", struct("doc_id", xxhash64("text").alias("text_hash"))
    )
    base_scores = unigram.score(keyed).withColumnRenamed("score", "base_score")
    ppm_scores = (
        PpmModel.train(train_docs, by_words=True)
        .score(keyed)
        .dropDuplicates(["doc_id"])
    )
    joined = base_scores.join(ppm_scores, "doc_id").withColumn(
        "doc_id", col("doc_id.doc_id")
    )
    return joined.select(
        "doc_id",
        is_held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(unigram.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "n_symbols",
        "n_escaped",
        "bits_per_symbol",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group, linked within Hamming distance 3."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def conversation_digests(
    turns: DataFrame, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Format the turns as windows, parse them back, and compute digests for each conversation.

    Unlike formatting, computing a digest requires a conversation's full text in a single row.
    """
    text = col("text")
    new_turns = F.filter(
        parse_turns(text), lambda _, index: index >= col("repeated_turns")
    )
    lines = transform(
        "new", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    parsed = build_chat_windows(turns, budget).withColumn("new", new_turns)
    windows = parsed.select(
        "conv_id",
        "first_turn",
        size("new").alias("turns"),
        length(text).alias("chars"),
        concat_ws("", lines).alias("lines"),
        concat_ws("", extract_targets(text, col("loss_spans"))).alias("targets"),
    )
    conversations = windows.groupBy("conv_id").agg(
        F.sum("turns").alias("n_turns"),
        F.sum("chars").alias("formatted_chars"),
        sort_array(collect_list(struct("first_turn", "lines", "targets"))).alias(
            "windows"
        ),
    )
    targets = concat_ws("", "windows.targets")
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2(concat_ws("", "windows.lines"), 256).alias("turns_sha256"),
        length(targets).cast("long").alias("loss_chars"),
        sha2(targets, 256).alias("loss_sha256"),
        "formatted_chars",
        size("windows").cast("long").alias("n_windows"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    predictions = LanguageModel.train(docs.filter(~is_held_out(4))).identify(docs)
    return predictions.select(
        "doc_id", is_held_out(4).alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute digests of each document's byte-level BPE token ids and of the decoded text."""
    tokenizer = ByteBpe.load(BYTE_TOKENIZER, tokenizer_dir)
    encoded = tokenizer.round_trip(
        read_table(spark, data_dir, "documents"), packed=True
    )
    return encoded.select(
        "doc_id",
        (octet_length("ids") / 4).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_index(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files and read back each document's offset and checksum."""
    encoder = DocumentEncoder(read_tokenizer(WORD_TOKENIZER, tokenizer_dir), end_id=2)
    docs = read_table(spark, data_dir, "documents")
    folder = new_scratch_folder(spark)
    token_files = TokenFiles.write(docs, folder, encoder)
    HadoopFileSystem(spark, folder).remove_at_exit(folder)
    return token_files.documents(spark, packed=True).select(
        "doc_id",
        "start",
        (octet_length("ids") / 4).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, *, shards: int = 24
) -> DataFrame:
    """Write all documents to shards of similar byte size and return each document's position."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_scratch_folder(spark)
    SlotMap.plan(docs, shards).save(spark, f"{folder}/maps")
    slot_map = SlotMap.load(spark, f"{folder}/maps")
    records = slot_map.write(docs, f"{folder}/shards").select(
        "doc_id",
        record_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        "shard",
        "virtual_slot",
    )
    HadoopFileSystem(spark, folder).remove_at_exit(folder)
    return with_positions(materialise(records), "slot").select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(slot_map.version).alias("map_version"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, training on 75% of the labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = QualityModel.train(docs, labels.filter(~is_held_out(4))).score(docs)
    return scored.withColumn("held_out", is_held_out(4)).select(
        "doc_id", "keep", "score", "content_score", "metadata_score", "held_out"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group near-duplicate vectors within each label, at a cosine similarity of 0.98."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def token_alignments(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each text's byte-level and SentencePiece tokens, and score how common its links are."""
    aligner = Aligner(
        ByteBpe.load(BYTE_TOKENIZER, tokenizer_dir).without_special_tokens(),
        SentencePieceTokenizer.load(PIECE_TOKENIZER, tokenizer_dir),
    )
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    docs = read_table(spark, data_dir, "documents")
    return PairIndex.build(docs, aligner, keep=[digest.alias("groups_sha256")]).scores()


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of 2-5 words, with a minimum count of 100."""
    counts = find_frequent_phrases(read_table(spark, data_dir, "documents"))
    return top_per_language(score_collocations(counts), 2000).withColumnsRenamed(
        {"count": "a", "left_count": "l", "right_count": "r", "total_words": "n"}
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts by kind, spans, and a digest of the regex spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(spans, ",")

    def count_by_kind(kinds: tuple[str, ...]) -> list[Column]:
        return [
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds
        ]

    return find_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *count_by_kind(PATTERN_KINDS),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        *count_by_kind(SCORED_KINDS),
    )
