"""Test that sketch-based estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from datetime import date
from decimal import Decimal

import pytest

from pesoledger.quality import estimates
from tests.support import connect_duckdb, index_by_key, values


@pytest.fixture(params=["large_sample", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2) if count else 0


def test_ticket_statistics(spark, data_dir):
    result = values(estimates.approx_ticket_stats(spark, data_dir))
    assert len(result) == 4
    for column, *stats in result:
        row_count, null_count, distinct_count = (
            connect_duckdb(data_dir)
            .table("tickets_concierto")
            .aggregate(
                f"count(*), count(*) - count({column}), count(DISTINCT {column})"
            )
            .fetchall()[0]
        )
        assert stats == [row_count, null_count, approx_count(distinct_count)]


def test_ticket_percentiles_are_observed_values_within_rank_error_bound(
    spark, data_dir
):
    query = """SELECT year(fecha_ticket), list(monto_ticket ORDER BY monto_ticket)
        FROM tickets_concierto WHERE fecha_ticket NOTNULL AND monto_ticket NOTNULL GROUP BY 1"""
    amounts_by_year = dict(connect_duckdb(data_dir).sql(query).fetchall())
    result = sorted(values(estimates.approx_ticket_quantiles(spark, data_dir)))

    percentiles = (25, 50, 75, 90, 99)
    assert [row[:2] for row in result] == [
        (y, p) for y in sorted(amounts_by_year) for p in percentiles
    ]
    assert result == sorted(result, key=lambda row: (row[0], row[3]))
    for year, percentile, ticket_count, amount in result:
        lower_rank = bisect_left(amounts_by_year[year], amount)
        upper_rank = bisect_right(amounts_by_year[year], amount)
        assert ticket_count == len(amounts_by_year[year])
        assert lower_rank < upper_rank
        assert lower_rank <= ticket_count * (percentile + 0.5) / 100 + 1
        assert upper_rank >= ticket_count * (percentile - 0.5) / 100 - 1


def test_percentile_preserves_precision_of_large_decimal(spark, extracts):
    data_dir = extracts(tickets_concierto=[(1, 1, "9999999999999999.99", "2024-01-01")])
    result = estimates.approx_ticket_quantiles(spark, data_dir, percents=[50])
    assert values(result, "amount") == [Decimal("9999999999999999.99")]


def test_active_borrowers(spark, data_dir):
    query = """
        WITH loans AS (
            SELECT date_trunc('month', fecha_inicio)::DATE AS begun, alumnoid FROM prestamo
            WHERE fecha_inicio NOTNULL AND alumnoid NOTNULL)
        SELECT begun, count(*), count(DISTINCT alumnoid),
            (SELECT count(DISTINCT alumnoid) FROM loans AS other
             WHERE date_diff('month', other.begun, loans.begun) BETWEEN 0 AND 11)
        FROM loans GROUP BY begun ORDER BY begun"""
    assert sorted(values(estimates.approx_active_borrowers(spark, data_dir))) == [
        (
            month,
            loan_count,
            approx_count(monthly_borrowers),
            approx_count(trailing_year_borrowers),
        )
        for month, loan_count, monthly_borrowers, trailing_year_borrowers in connect_duckdb(
            data_dir
        )
        .sql(query)
        .fetchall()
    ]


def test_trailing_year_window_spans_calendar_months_not_rows(spark, extracts):
    loans = [(1, "2023-01-31"), (2, "2023-12-01"), (2, "2024-01-01"), (3, "2025-05-05")]
    data_dir = extracts(
        prestamo=[
            (loan_id, 1, student_id, start_date)
            for loan_id, (student_id, start_date) in enumerate(loans)
        ]
    )
    result = estimates.approx_active_borrowers(spark, data_dir)
    assert index_by_key(result, "loan_month", "year_borrowers") == {
        date(2023, 1, 1): 1,
        date(2023, 12, 1): 2,
        date(2024, 1, 1): 1,
        date(2025, 5, 1): 1,
    }


def test_frequent_keys(spark, data_dir):
    result = values(estimates.approx_frequent_keys(spark, data_dir))
    for table, column in estimates.SKEW_PRONE_COLUMNS:
        query = (
            f"SELECT {column}, count(*) FROM {table} WHERE {column} NOTNULL GROUP BY 1"
        )
        exact_counts = dict(connect_duckdb(data_dir).sql(query).fetchall())
        non_null_count = sum(exact_counts.values())
        estimated_counts = {
            key: count for source, key, count in result if source == f"{table}.{column}"
        }

        assert {
            key for key, count in exact_counts.items() if count >= 0.01 * non_null_count
        } <= estimated_counts.keys()
        for key, estimate in estimated_counts.items():
            assert exact_counts[key] >= 0.005 * non_null_count
            assert abs(estimate - exact_counts[key]) <= 0.005 * non_null_count
