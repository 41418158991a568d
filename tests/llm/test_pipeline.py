"""Pipeline tests on a synthetic corpus with low-quality documents and a leaked benchmark item."""

import shutil
from functools import partial
from pathlib import Path

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from pesoledger.llm.chunks import read_tokenizer
from pesoledger.llm.language import LanguageModel
from pesoledger.llm.queries import BYTE_TOKENIZER
from pesoledger.sources.scratch import materialise
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.stopping import SimulatedCrash, stopping
from tests.support import to_multiset, create_df, index_by_key, values

ALPHABETS = {"north": "abcdefgh", "south": "mnopqrst"}
BENCHMARK_TEXT = generate_text("item", 20, ALPHABETS["north"])
CLEAN_ROWS = [
    (100 * lang_index + n, generate_text((lang, n), 400, alphabet), lang, "site")
    for lang_index, (lang, alphabet) in enumerate(ALPHABETS.items(), 1)
    for n in range(20)
]
LOW_QUALITY_ROWS = [
    (300 + n, text.upper().replace(" ", "!! "), *rest)
    for n, (_, text, *rest) in enumerate(CLEAN_ROWS)
]

# Rows that each stage is expected to filter out.
BAD_ROWS_BY_STAGE = {
    "language_id": [
        (400, None, "north"),
        (401, "12 34", "south"),
        (402, "日本語のテキスト", None),
    ],
    "quality_classifier": LOW_QUALITY_ROWS,
    "simhash_near_dedup": [
        (410, *CLEAN_ROWS[0][1:]),
        (411, f"{CLEAN_ROWS[1][1]} abc", *CLEAN_ROWS[1][2:]),
    ],
    "benchmark_decontamination": [
        (
            420,
            f"{generate_text(0, 400, ALPHABETS['north'])} {BENCHMARK_TEXT}",
            "north",
            "site",
        )
    ],
    "bpe_encoding": [],
}
ROWS = [*CLEAN_ROWS, *(row for rows in BAD_ROWS_BY_STAGE.values() for row in rows)]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    labels = [(row[0], 1) for row in CLEAN_ROWS[::2]] + [
        (row[0], 0) for row in LOW_QUALITY_ROWS[::2]
    ]
    documents(spark, ROWS).write.parquet(f"{corpus_dir}/documents.parquet")
    create_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    create_df(spark, "item_id long, text string", [(1, BENCHMARK_TEXT)]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return corpus_dir


def test_each_stage_removes_only_expected_rows(spark, corpus):
    docs_df = documents(spark, ROWS)
    assert [name for name, _ in corpus_pipeline.STAGES] == list(BAD_ROWS_BY_STAGE)
    for name, stage in corpus_pipeline.STAGES:
        input_ids = set(values(docs_df, "doc_id"))
        docs_df = materialise(stage(spark, docs_df, corpus))
        assert input_ids - set(values(docs_df, "doc_id")) == {
            row[0] for row in BAD_ROWS_BY_STAGE[name]
        }, name


def test_resumes_after_crash_and_encodes_clean_documents(spark, corpus, tmp_path):
    run_pipeline = partial(corpus_pipeline.run, spark, work_dir=str(tmp_path))
    with stopping(after_commits=2), pytest.raises(SimulatedCrash):
        run_pipeline(corpus)
    tokenizer = Tokenizer.from_str(read_tokenizer(BYTE_TOKENIZER))
    encoded = index_by_key(run_pipeline(corpus), "doc_id", "ids", "decodes")
    assert encoded == {
        doc_id: (tokenizer.encode(text).ids, True) for doc_id, text, *_ in CLEAN_ROWS
    }
    assert len(list(tmp_path.glob("*/v*"))) == len(corpus_pipeline.STAGES)


def test_rerun_recomputes_only_stages_with_changed_inputs(spark, corpus, tmp_path):
    def run_pipeline():
        output_ids = set(
            values(
                corpus_pipeline.run(spark, corpus_copy, work_dir=str(work_dir)),
                "doc_id",
            )
        )
        return output_ids, [
            len(list(work_dir.glob(f"{name}/v*"))) for name in BAD_ROWS_BY_STAGE
        ]

    corpus_copy = shutil.copytree(corpus, str(tmp_path / "corpus"))
    work_dir = tmp_path / "work"
    clean_ids = {row[0] for row in CLEAN_ROWS}
    assert run_pipeline() == run_pipeline() == (clean_ids, [1, 1, 1, 1, 1])
    new_item_df = create_df(
        spark, "item_id long, text string", [(2, CLEAN_ROWS[5][1][:200])]
    )
    new_item_df.write.parquet(f"{corpus_copy}/benchmark.parquet", "append")
    assert run_pipeline() == (clean_ids - {CLEAN_ROWS[5][0]}, [1, 1, 1, 2, 2])
    new_docs_df = documents(
        spark, [(900, generate_text(900, 400, ALPHABETS["north"]), "north", "site")]
    )
    new_docs_df.write.parquet(f"{corpus_copy}/documents.parquet", "append")
    assert run_pipeline() == (clean_ids - {CLEAN_ROWS[5][0]} | {900}, [2, 2, 2, 3, 3])


def test_run_without_work_dir_keeps_only_final_output(spark, corpus):
    output_file, *_ = corpus_pipeline.run(spark, corpus).inputFiles()
    work_dir = Path(output_file.removeprefix("file://")).parents[2]
    assert [stage_dir.name for stage_dir in work_dir.iterdir()] == ["bpe_encoding"]


def test_unlabelled_corpus_skips_language_check_unless_saved_model_exists(
    spark, tmp_path
):
    def get_dropped_ids():
        filtered_df = corpus_pipeline.keep_identified_languages(
            spark, unlabelled_df, str(tmp_path)
        )
        return {row[0] for row in ROWS} - set(values(filtered_df, "doc_id"))

    unlabelled_df = documents(spark, [row[:2] for row in ROWS])
    with pytest.warns(UserWarning, match="languages are not checked"):
        assert get_dropped_ids() == {400, 401}
    model = LanguageModel.train(documents(spark, CLEAN_ROWS))
    model.save(spark, str(tmp_path / corpus_pipeline.LANGUAGE_MODEL))
    assert get_dropped_ids() == {400, 401, 402}


@pytest.mark.parametrize(
    "rows", [[], [*ROWS, *make_edge_case_rows(60_000)]], ids=["empty", "odd"]
)
@pytest.mark.parametrize("name", BAD_ROWS_BY_STAGE)
def test_stage_handles_edge_cases_and_preserves_extra_columns(
    spark, corpus, name, rows
):
    docs_df = with_conflicting_columns(documents(spark, rows))
    result_df = materialise(dict(corpus_pipeline.STAGES)[name](spark, docs_df, corpus))
    if name == "bpe_encoding":
        assert values(result_df, "decodes") == [True] * len(rows)
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert to_multiset(result_df) <= to_multiset(docs_df)
