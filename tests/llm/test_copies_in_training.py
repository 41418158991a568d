"""Test that heavily duplicated rows do not displace other examples from a training sample."""

from pyspark.sql.functions import explode, lit, sequence, xxhash64

from pesoledger.llm.fitting import bounded_sample
from pesoledger.llm.language import LanguageModel
from pesoledger.llm.quality import CoTrainingConfig, QualityModel
from tests.llm.support import documents, generate_text
from tests.support import create_df, values


def duplicate_rows(df, num_copies):
    return df.withColumn("copy", explode(sequence(lit(1), lit(num_copies)))).drop(
        "copy"
    )


def test_heavily_duplicated_row_does_not_change_sample(spark):
    base_df = spark.range(400)
    skewed_df = base_df.union(duplicate_rows(base_df.filter("id = 7"), 50_000))
    expected, actual = (
        values(bounded_sample(df, xxhash64("id"), 50)) for df in (base_df, skewed_df)
    )
    assert actual == expected and len(actual) > 40


def test_identifies_languages_when_nearly_all_rows_are_duplicates(spark):
    alphabets = {"aa": "abcdefg", "zz": "tuvwxyz"}
    rows = [
        (n, generate_text((n, lang), 30, alphabets[lang]), lang)
        for lang in alphabets
        for n in range(3)
    ]
    docs_df = documents(spark, rows)
    model = LanguageModel.train(duplicate_rows(docs_df, 3000), calibration_texts=20)
    predictions = values(model.identify(docs_df), "lang", "lang_pred", "ambiguous")
    assert set(predictions) == {(lang, lang, False) for lang in alphabets}


def test_heavily_duplicated_labelled_row_does_not_change_quality_model(spark):
    rows = [
        (n, generate_text(n, 40, "abcdefgh" if n % 2 else "#$%&123")) for n in range(40)
    ]
    docs_df = documents(spark, rows)
    labels_df = create_df(
        spark, "doc_id long, quality int", [(n, n % 2) for n in range(40)]
    )
    skewed_df = docs_df.union(duplicate_rows(docs_df.filter("doc_id = 1"), 5000))
    baseline_model, model = (
        QualityModel.train(
            df, labels_df, training=CoTrainingConfig(max_labels=50, exchanges=0)
        )
        for df in (docs_df, skewed_df)
    )
    assert model == baseline_model
    assert sorted(values(model.keep_good(docs_df), "doc_id")) == list(range(1, 40, 2))
