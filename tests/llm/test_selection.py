from collections import Counter

import pytest

from pesoledger.llm.selection import deduplicate_by_keys, exclude_by_keys, row_key
from pesoledger.operators import key_filter
from tests.llm.support import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import to_multiset, track_rows_shuffled

ROWS = [
    *make_edge_case_rows(10),
    *[(50, "a listed copy")] * 90,
    *[(51, "another copy")] * 90,
]


@pytest.mark.parametrize("is_large", [False, True])
def test_key_filters_handle_duplicate_rows_and_preserve_other_columns(
    spark, request, is_large
):
    if is_large:
        request.getfixturevalue("large_table_paths")
        request.getfixturevalue("monkeypatch").setattr(key_filter, "MAX_WORDS", 0)
    docs_df = with_conflicting_columns(documents(spark, ROWS))
    keys_df = (
        docs_df.filter("doc_id IS NULL OR doc_id % 2 = 0").select(row_key()).distinct()
    )
    matched_rows = {row for row in ROWS if row[0] is None or row[0] % 2 == 0}

    deduplicated_df = deduplicate_by_keys(docs_df, keys_df)
    unmatched_df = exclude_by_keys(docs_df, keys_df)
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == Counter(
        matched_rows
    )
    assert to_multiset(unmatched_df.select("doc_id", "text")) == Counter(
        row for row in ROWS if row not in matched_rows
    )
    assert deduplicated_df.dtypes == unmatched_df.dtypes == docs_df.dtypes
    assert {*deduplicated_df.collect(), *unmatched_df.collect()} == set(
        docs_df.collect()
    )


@pytest.mark.usefixtures("large_table_paths")
def test_deduplication_shuffles_only_removal_candidates(spark):
    docs_df = spark.range(20_000).selectExpr("id AS doc_id", "hex(id) AS text")
    deduplicated_df = deduplicate_by_keys(
        docs_df, docs_df.filter("doc_id % 20 > 0").select(row_key())
    )
    with track_rows_shuffled(spark) as shuffled_row_counts:
        assert len(deduplicated_df.collect()) == 19_000
    assert max(shuffled_row_counts) < 1100
