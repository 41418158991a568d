"""Tests for loan query tuning: data skipping by either date, table statistics and join shuffles."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_dt_interval, pmod

from pesoledger.functions.dates import Period, timestamp_ntz_lit
from pesoledger.jobs import JOBS, check_sql
from pesoledger.operators import key_filter
from pesoledger.operators.key_filter import BloomFilter, prefilter_parent
from pesoledger.operators.skew import join_parent
from pesoledger.reports import backlog
from pesoledger.reports.backlog import (
    BY_BOTH_DATES,
    DUE,
    RETURNED,
    LOANS_BY_BOTH_DATES_TABLE,
)
from pesoledger.sources.extracts import read_extract
from pesoledger.sources.names import create_cost_based_session, create_reader_session
from tests.cases import CODES, STUDENTS, make_late_loan
from tests.support import (
    add_file,
    assert_same_as_sql,
    to_multiset,
    create_df,
    track_rows_scanned,
    track_rows_shuffled,
    values,
)


def test_single_table_preserves_all_loans_and_prunes_by_either_date(
    spark, awkward, sample, warehouse
):
    for data_dir in (awkward, sample):
        backlog.store_loans_by_both_dates(warehouse, data_dir)
        loans_df = read_extract(spark, data_dir, "prestamo")
        stored_df = warehouse.read(LOANS_BY_BOTH_DATES_TABLE)
        assert to_multiset(stored_df.select(*loans_df.columns)) == to_multiset(loans_df)
    for date_column in (DUE, RETURNED):
        with track_rows_scanned(spark) as rows_scanned:
            matched_rows = to_multiset(
                BY_BOTH_DATES.lookup(stored_df, date_column, Period.year(2023))
            )
        assert matched_rows == to_multiset(
            loans_df.filter(Period.year(2023).holds(date_column))
        )
        assert rows_scanned == [matched_rows.total()]
    with track_rows_scanned(spark) as rows_scanned:
        matched_count = len(
            backlog.filter_loans_for_period(stored_df, Period.year(2023)).collect()
        )
    assert rows_scanned == [matched_count] and matched_count < 0.3 * loans_df.count()


def test_file_statistics_skip_data_by_either_date_within_partition(spark, warehouse):
    def random_timestamp(seed):
        day_offset = pmod(F.hash("id", lit(seed)), 365)
        return timestamp_ntz_lit(datetime(2023, 1, 1)) + make_dt_interval(day_offset)

    loans_df = spark.range(2_000_000).select(
        random_timestamp(1).alias(DUE), random_timestamp(2).alias(RETURNED)
    )
    stored_df = warehouse.rebuild(
        "year", BY_BOTH_DATES.arrange(loans_df), BY_BOTH_DATES.folder_columns
    )
    week = Period(datetime(2023, 5, 1), datetime(2023, 5, 8))
    for date_column in (DUE, RETURNED):
        with track_rows_scanned(spark) as rows_scanned:
            matched_count = BY_BOTH_DATES.lookup(stored_df, date_column, week).count()
        assert matched_count == loans_df.filter(week.holds(date_column)).count()
        assert sum(rows_scanned) < 0.25 * 2_000_000


def test_backlog_rollforward_matches_hand_computed_result(run):
    loans = [
        (1, 1, 1, None, "2020-01-01", "2023-01-03T09:00"),
        (2, 1, 1, None, "2023-01-03T08:00", "2023-01-03T09:00"),
        (3, 1, 1, None, "2023-06-01", "2023-06-01"),
        (4, 1, 1, None, "2022-01-01", "2022-12-31T23:59:59"),
        (5, 1, 3, None, "2023-12-30", None),
        (6, 1, 404, None, None, "2023-12-31"),
    ]
    rollforward_df = run(
        "overdue_backlog_rollforward", cliente=STUDENTS, prestamo=loans
    )
    assert sorted(values(rollforward_df), key=lambda row: row[1]) == [
        (1, date(2023, 1, 1), 0, 0, 1, 0, 0, 1),
        (1, date(2023, 1, 2), 0, 0, 1, 0, 0, 1),
        (1, date(2023, 1, 3), 1, 2, 1, 1, 2, 0),
        (1, date(2023, 6, 1), 1, 1, 0, 0, 0, 0),
        (None, date(2023, 12, 30), 1, 0, 0, 1, 0, 1),
        (None, date(2023, 12, 31), 0, 1, 1, 0, 0, 1),
    ]


def make_library_extracts(extracts, other_loans):
    """Create extracts with many students and books, but only 100 late returns due in 2023."""
    return extracts(
        catalogo=CODES,
        cliente=[
            {"numrun": n, "carreraid": 1, "nombre": f"name {n}"} for n in range(20_000)
        ],
        libro=[(n, f"title {n}") for n in range(20_000)],
        prestamo=[
            *(make_late_loan(n, 30, 7 * n, 11 * n) for n in range(100)),
            *other_loans,
        ],
    )


@pytest.fixture
def large_library(extracts):
    older_loans = [
        (n, n, n, None, "2019-01-01", "2019-01-02") for n in range(100, 20_000)
    ]
    return make_library_extracts(
        extracts, [*older_loans, (-1, 1, 1, None, "9999-01-01", None)]
    )


def test_outlier_date_does_not_distort_row_count_estimate(
    spark, large_library, warehouse
):
    backlog.store_loans_by_both_dates(warehouse, large_library)
    stored_df = warehouse.read(
        LOANS_BY_BOTH_DATES_TABLE, create_cost_based_session(spark)
    )
    peak_year_df = BY_BOTH_DATES.lookup(stored_df, DUE, Period.year(2019))
    (plan,) = values(
        peak_year_df.sparkSession.sql("EXPLAIN COST TABLE {busy}", busy=peak_year_df)
    )
    assert float(re.search(r"rowCount=([^,)]+)", plan)[1]) == pytest.approx(
        19_900, rel=0.05
    )


def test_fines_view_prefilters_students_and_books_before_shuffle(
    spark, large_library, warehouse, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    sql = check_sql(JOBS["late_fines"])
    fines_df = JOBS["late_fines"](spark, large_library, warehouse=warehouse)
    with track_rows_shuffled(spark) as rows_shuffled:
        assert assert_same_as_sql(fines_df, sql, large_library) == 100
    assert 100 <= max(rows_shuffled) < 200

    new_loans = [make_late_loan(-n, 30, borrower=n, book=n) for n in range(2, 3002)]
    add_file(large_library, "prestamo", new_loans)
    fines_df = (
        create_reader_session(spark).table("public.late_fines").orderBy("prestamoid")
    )
    assert assert_same_as_sql(fines_df, sql, large_library) == 3100


@pytest.mark.parametrize(
    ("max_words", "most_kept"), [(2**20, 5300), (256, 35_000), (64, 100_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, max_words, most_kept
):
    monkeypatch.setattr(key_filter, "MAX_WORDS", max_words)
    join_keys_df = spark.range(0, 100_000, 20).select(col("id").cast("int"))
    candidate_keys = set(
        values(prefilter_parent(spark.range(100_000), join_keys_df, "id"))
    )
    assert (
        set(range(0, 100_000, 20)) <= candidate_keys
        and len(candidate_keys) <= most_kept
    )
    assert BloomFilter.for_keys(max_words * 20).words == max_words


@pytest.mark.usefixtures("large_table_paths")
@pytest.mark.parametrize("keys", [[], [None], ["a", "a", "z", None]])
def test_sparse_join_matches_regular_join(spark, keys):
    child_df = create_df(spark, "key string", [(key,) for key in keys])
    parent_df = create_df(
        spark, "key string, name int", [("a", 1), ("b", 2), (None, 3)]
    )
    joined_df = join_parent(child_df, parent_df, "key", "left", sparse=True)
    assert to_multiset(joined_df) == to_multiset(
        child_df.join(parent_df, "key", "left")
    )
