"""Language identification tests using synthetic languages, each with its own alphabet."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from pesoledger.llm.language import LanguageModel, build_codewords
from pesoledger.llm.queries import predicted_languages
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import index_by_key, values

LETTERS = "abcdefghijklmnopqrstuvwxyzéñßж"


def make_corpus(n_languages, text_ids, n_words):
    """Generate labelled rows in which adjacent languages share most of their alphabet."""
    return [
        (
            1000 * language + text_id,
            generate_text((language, text_id), n_words, LETTERS[2 * language :][:8]),
            f"l{language}",
        )
        for language in range(n_languages)
        for text_id in text_ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.train(
        with_conflicting_columns(documents(spark, make_corpus(4, range(20), 50)))
    )


def test_held_out_accuracy_on_sample(spark, sample):
    labelled_df = spark.read.parquet(f"{sample}/documents.parquet")
    rows = (
        predicted_languages(spark, sample)
        .join(labelled_df, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert len(rows) > 200
    assert (
        np.mean([row.lang_pred == row.lang and not row.ambiguous for row in rows])
        > 0.98
    )


@pytest.mark.parametrize("languages", [2, 11])
def test_held_out_accuracy_with_exhaustive_and_random_codes(spark, languages):
    trained_model = LanguageModel.train(
        documents(spark, make_corpus(languages, range(30), 60)), calibration_texts=20
    )
    predictions_df = trained_model.identify(
        documents(spark, make_corpus(languages, range(30, 50), 25))
    )
    assert (
        np.mean(
            [
                lang == lang_pred
                for lang, lang_pred in values(predictions_df, "lang", "lang_pred")
            ]
        )
        > 0.97
    )


@pytest.mark.parametrize(
    ("languages", "apart"), [(2, 1), (4, 4), (6, 16), (7, 12), (100, 18)]
)
def test_codewords_meet_minimum_hamming_distance(languages, apart):
    codewords = build_codewords(languages)
    assert (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(languages, 1)
    ].min() >= apart
    assert np.all(np.abs(codewords.sum(axis=0)) < languages)


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    model_path = str(tmp_path / "languages.npz")
    docs_df = documents(spark, make_corpus(4, [99], 5))
    model.save(spark, model_path)
    assert values(LanguageModel.load(spark, model_path).identify(docs_df)) == values(
        model.identify(docs_df)
    )


def test_decoding_corrects_any_single_classifier_error(model):
    for language, codeword in enumerate(model.codewords):
        single_error_outputs = 3 * codeword * (1 - 2 * np.eye(len(codeword)))
        assert set(model.distances(single_error_outputs).argmin(axis=1)) == {language}


def compute_reference_features(text):
    padded = b"   " + " ".join(re.findall(r"[^\W\d_]+", text.lower())).encode() + b" "
    ngrams = (
        padded[end - n : end] for end in range(4, len(padded) + 1) for n in (2, 3, 4)
    )
    return [
        (int.from_bytes(ngram) * 0x9E3779B97F4A7C15 % 2**64) >> 46 for ngram in ngrams
    ]


def test_classifier_weights_correlate_with_ngram_log_frequency_ratios(model):
    counts = {language: Counter() for language in model.languages}
    for _, text, language in make_corpus(4, range(20), 50):
        counts[language].update(compute_reference_features(text))
    features = sorted(set().union(*counts.values()))
    frequencies = np.array(
        [
            [lang_counts[feature] for feature in features]
            for lang_counts in counts.values()
        ],
        float,
    )
    frequencies /= frequencies.sum(axis=1, keepdims=True)
    for weights, signs in zip(model.weights[:, features], model.codewords.T):
        log_positive, log_negative = (
            np.log(frequencies[signs == sign].mean(axis=0) + 2**-18) for sign in (1, -1)
        )
        assert np.corrcoef(weights, log_positive - log_negative)[0, 1] == pytest.approx(
            1
        )


def test_predictions_match_reference_loss_weighted_decoding(spark, model):
    rows = [(n, generate_text(n, 1 + n % 5, LETTERS[:16]).title()) for n in range(200)]
    predictions_df = model.identify(documents(spark, rows))
    predictions = index_by_key(
        predictions_df, "doc_id", "lang_pred", "score", "ambiguous"
    )
    for doc_id, text in rows:
        features = compute_reference_features(text)
        outputs = [
            float(sum(weights[features])) / (len(features) / 3 + 16)
            for weights in model.weights
        ]
        odds = []
        for language, codeword, reliability in zip(
            model.languages, model.codewords, model.reliability
        ):
            losses = [
                math.log1p(math.exp(-bit * output))
                for bit, output in zip(codeword, outputs)
            ]
            odds.append((math.exp(-2 * reliability @ losses), language))
        (runner_up_odds, _), (best_odds, language) = sorted(odds)[-2:]
        expected_score = pytest.approx(
            best_odds / sum(lang_odds for lang_odds, _ in odds), rel=1e-4
        )
        assert predictions[doc_id] == (
            language,
            expected_score,
            best_odds < 2 * runner_up_odds,
        )
    assert {ambiguous for _, _, ambiguous in predictions.values()} == {True, False}


def test_max_languages_is_enforced_and_configurable(spark):
    alphabets = ["".join(chr(0x4E00 + 8 * n + k) for k in range(8)) for n in range(300)]
    docs_df = documents(
        spark,
        [
            (n, generate_text(n, 60, alphabet), f"l{n}")
            for n, alphabet in enumerate(alphabets)
        ],
    )
    with pytest.raises(ValueError, match="max_languages, 256"):
        LanguageModel.train(docs_df)
    predictions = values(
        LanguageModel.train(docs_df, max_languages=300).identify(docs_df),
        "lang",
        "lang_pred",
    )
    assert all(lang == lang_pred for lang, lang_pred in predictions)


def test_unknown_scripts_are_ambiguous_and_texts_without_letters_undetermined(
    spark, model
):
    texts = [
        "日本語のテキスト",
        "12 + 34 😀",
        "",
        None,
        generate_text("x", 20, "abcdefgh").upper(),
    ]
    predictions = model.identify(documents(spark, list(enumerate(texts))))
    predictions = index_by_key(predictions, "doc_id", "lang_pred", "score", "ambiguous")
    assert predictions[0][0] != "und" and predictions[0][2]
    assert predictions[1] == predictions[2] == predictions[3] == ("und", 0, True)
    assert predictions[4] == ("l0", pytest.approx(1, abs=0.2), False)


def test_predictions_depend_only_on_text_and_preserve_edge_case_rows(spark, model):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    relabelled_df = docs_df.withColumns(
        {"lang": lit("l3"), "source": lit("x"), "doc_id": lit(5)}
    )
    predictions, relabelled_predictions = (
        sorted(values(model.identify(df), "lang_pred", "score", "ambiguous"))
        for df in (
            docs_df,
            relabelled_df,
        )
    )
    assert predictions == relabelled_predictions and len(predictions) == len(
        make_edge_case_rows()
    )
    assert all(0 <= score <= 1 for _, score, _ in predictions)
    identified_df = model.keep_identified(docs_df)
    assert (identified_df.columns, identified_df.count()) == (
        docs_df.columns,
        sum(not row[2] for row in predictions),
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], "und"),
        ([(1, "abc", None)], "und"),
        ([(1, "xyz", "only")], "only"),
        ([(1, None, "a"), (2, "abc", "b"), (2, "abc", "b")], "b"),
        ([(1, "abc", "tied"), (2, "abc", "also tied")], "also tied"),
    ],
)
def test_trains_on_empty_or_minimal_data(spark, rows, expected):
    trained_model = LanguageModel.train(documents(spark, rows))
    assert values(
        trained_model.identify(documents(spark, [(1, "abc")])), "lang_pred"
    ) == [expected]
    assert trained_model.identify(documents(spark, [])).count() == 0
