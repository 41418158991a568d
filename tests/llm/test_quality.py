"""Quality classifier tests. The low-quality documents and their source sites are synthetic."""

import random
from collections import defaultdict

import numpy as np
import pytest

from pesoledger.llm.quality import CoTrainingConfig, QualityModel
from pesoledger.llm.queries import quality_scores
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, index_by_key, values

LABEL_SCHEMA = "doc_id long, quality int"
FAST_CO_TRAINING = CoTrainingConfig(exchanges=1)

STYLES = {
    "prose": lambda seed: generate_text(seed, 80),
    "shouting": lambda seed: generate_text(seed, 60).upper().replace(" ", "!! "),
    "numbers": lambda seed: generate_text(seed, 80, "abcdefghijkl0123"),
}


def make_documents(style, source, doc_ids):
    return [(doc_id, STYLES[style](doc_id), "en", source) for doc_id in doc_ids]


def test_held_out_accuracy_and_calibration_on_sample(spark, sample):
    labels_df = spark.read.parquet(f"{sample}/labels.parquet")
    rows = (
        quality_scores(spark, sample)
        .join(labels_df, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert np.mean([row.keep for row in rows if row.quality]) > 0.97
    assert np.mean([not row.keep for row in rows if not row.quality]) > 0.85
    assert np.mean([(row.score - row.quality) ** 2 for row in rows]) < 0.02


def test_each_view_learns_unlabelled_patterns_from_pseudo_labels(spark):
    labelled = [
        *make_documents("prose", "library", range(100)),
        *make_documents("shouting", "farm", range(100, 200)),
    ]
    unlabelled = [
        *make_documents("numbers", "farm", range(200, 400)),
        *make_documents("shouting", "mill", range(400, 600)),
    ]
    docs_df = documents(
        spark,
        [*labelled, *unlabelled, *make_documents("prose", "press", range(600, 800))],
    )
    labels_df = create_df(
        spark, LABEL_SCHEMA, [(doc_id, int(doc_id < 100)) for doc_id in range(200)]
    )
    held_out_df = documents(
        spark,
        [
            *make_documents("numbers", "elsewhere", [-1]),
            *make_documents("prose", "mill", [-2]),
        ],
    )

    def train_and_score(exchanges):
        model = QualityModel.train(
            docs_df, labels_df, training=CoTrainingConfig(exchanges=exchanges)
        )
        scores = index_by_key(
            model.score(held_out_df), "doc_id", "content_score", "metadata_score"
        )
        return scores[-1][0], scores[-2][1]

    assert min(train_and_score(exchanges=0)) > 0.3
    assert max(train_and_score(exchanges=2)) < 0.1


@pytest.fixture(scope="module")
def web(spark):
    """Return the labels and a (model, scored rows) pair after zero and one co-training rounds.

    The corpus spans 2,000 hosts, half of them low quality. Half of each low-quality host's
    pages cannot be distinguished from high-quality pages by their text.
    """
    rows = [
        (
            n,
            STYLES["shouting" if n % 2 and n < 6000 else "prose"](n),
            "en",
            f"host{n % 2000}",
        )
        for n in range(12_000)
    ]
    labels_by_id = {n: 1 - n % 2 for n in random.Random(0).sample(range(12_000), 400)}
    docs_df = documents(spark, rows)
    labels_df = create_df(spark, LABEL_SCHEMA, list(labels_by_id.items()))

    def train_and_score(exchanges):
        config = CoTrainingConfig(
            ("source",), exchanges=exchanges, max_pseudo_labels=20_000
        )
        model = QualityModel.train(docs_df, labels_df, training=config)
        return model, model.score(docs_df).drop("text").collect()

    return labels_by_id, train_and_score(0), train_and_score(1)


def test_co_training_beats_supervised_baseline_with_many_hosts(web):
    labels_by_id, *training_runs = web
    baseline_accuracy, co_training_accuracy = (
        np.mean(
            [
                row.keep != row.doc_id % 2
                for row in rows
                if row.doc_id not in labels_by_id
            ]
        )
        for _, rows in training_runs
    )
    assert baseline_accuracy < 0.85 and co_training_accuracy > 0.97


def test_co_training_round_matches_reference(web):
    labels_by_id, (_, baseline_rows), (model, _) = web
    pseudo_labels = {
        score_col: {
            row.doc_id: row[score_col] > 0.5
            for row in baseline_rows
            if row.doc_id not in labels_by_id
            and max(row[score_col], 1 - row[score_col]) >= 0.97
        }
        for score_col in ("content_score", "metadata_score")
    }
    assert model.metadata.pseudo_labels == len(pseudo_labels["content_score"]) > 0
    assert model.content.pseudo_labels == len(pseudo_labels["metadata_score"])

    examples = labels_by_id | pseudo_labels["content_score"]
    labels_by_host = defaultdict(list)
    for doc_id, label in examples.items():
        labels_by_host[doc_id % 2000].append(label)
    prior = (sum(examples.values()) + 1) / (len(examples) + 2)
    smoothed_rates = np.sort(
        [
            (sum(labels) + 2 * prior) / (len(labels) + 2)
            for labels in labels_by_host.values()
        ]
    )
    expected_weights = np.log(smoothed_rates / (1 - smoothed_rates)) - np.log(
        prior / (1 - prior)
    )
    weights = np.sort(model.metadata.sparse_weights)
    assert weights / weights[-1] == pytest.approx(
        expected_weights / expected_weights[-1]
    )


def test_content_and_metadata_views_use_disjoint_columns(spark, web):
    _, _, (model, _) = web
    rows = [
        (0, text, "en", f"host{n}")
        for text in ("a b", "LOUD!!\n" * 999)
        for n in (0, 1)
    ]
    scored_df = model.score(documents(spark, rows))
    assert len(set(values(scored_df, "text", "content_score"))) == 2
    assert len(set(values(scored_df, "source", "metadata_score"))) == 2
    assert len(set(values(scored_df, "content_score", "metadata_score"))) == 4


def test_uninformative_view_produces_no_pseudo_labels(spark):
    rows = [
        (n, "ab " * 40 if n % 2 else "A! " * 40, "en", f"site{n % 7}")
        for n in range(400)
    ]
    labels_df = create_df(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(300)])
    config = CoTrainingConfig(max_labels=120, exchanges=1, max_pseudo_labels=30)
    model = QualityModel.train(documents(spark, rows), labels_df, training=config)
    assert model.content.pseudo_labels == 0 < model.metadata.pseudo_labels <= 30
    assert sorted(values(model.keep_good(documents(spark, rows)), "doc_id")) == list(
        range(1, 400, 2)
    )


def test_filters_rare_low_quality_documents_when_one_view_predicts_majority_class(
    spark,
):
    rows = [
        (n, "ab " * 40 if n % 50 else "A! " * 40, "en", "site") for n in range(3000)
    ]
    labels_df = create_df(
        spark, LABEL_SCHEMA, [(n, int(n % 50 > 0)) for n in range(500)]
    )
    model = QualityModel.train(documents(spark, rows), labels_df)
    assert model.keep_good(documents(spark, rows)).count() == 3000 - 60


def test_handles_edge_case_rows_and_labels_regardless_of_partitioning(spark, tmp_path):
    rows = [
        *make_edge_case_rows(),
        *make_documents("prose", None, range(100, 130)),
        *make_documents("shouting", "x", range(130, 160)),
    ]
    valid_labels = [(doc_id, int(doc_id < 130)) for doc_id in range(100, 160)]
    labels_df = with_conflicting_columns(
        create_df(
            spark,
            LABEL_SCHEMA,
            [
                *valid_labels,
                *valid_labels[:5],
                (110, 0),
                (3, None),
                (None, 1),
                (999, 0),
            ],
        )
    )
    docs_df = with_conflicting_columns(documents(spark, rows))
    model, repartitioned_model = (
        QualityModel.train(df, labels_df, training=FAST_CO_TRAINING)
        for df in (docs_df, docs_df.repartition(5))
    )
    repartitioned_model.save(spark, str(tmp_path / "quality.json"))
    assert QualityModel.load(spark, str(tmp_path / "quality.json")) == model

    scored_rows = values(model.score(docs_df), "text", "score", "keep")
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for _, score, _ in scored_rows
    )
    assert {row[1:] for row in scored_rows if not (row[0] or "").strip()} == {
        (0, False)
    }
    filtered_df = model.keep_good(docs_df)
    assert (filtered_df.columns, filtered_df.count()) == (
        docs_df.columns,
        sum(keep for _, _, keep in scored_rows),
    )


@pytest.mark.parametrize(
    ("labels", "kept"), [([], 9), ([(1, 1), (2, 1)], 9), ([(1, 0), (2, 0)], 0)]
)
def test_trains_with_no_labels_or_single_class(spark, labels, kept):
    docs_df = documents(spark, make_documents("prose", "x", range(9)))
    model = QualityModel.train(
        docs_df, create_df(spark, LABEL_SCHEMA, labels), training=FAST_CO_TRAINING
    )
    assert model.keep_good(docs_df).count() == kept


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    model = QualityModel.train(
        empty_df, create_df(spark, LABEL_SCHEMA, [(1, 1)]), training=FAST_CO_TRAINING
    )
    assert model.score(empty_df).count() == 0
