import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pytest

from pesoledger.models.income import assign_brackets, income_brackets_fitted
from pesoledger.models.late_returns import late_return_risk, score_risk
from pesoledger.models.rent import rent_estimate
from pesoledger.reports.customers import INCOME_LIMITS
from pesoledger.sources.extracts import read_extract
from tests.awkward import generate_edge_case_tables
from tests.support import connect_duckdb, index_by_key, values


def squared_error(incomes, upper_limits):
    groups = defaultdict(list)
    for income in incomes:
        groups[sum(income > limit for limit in upper_limits)].append(float(income))
    return sum(np.var(group) * len(group) for group in groups.values())


def assert_valid_brackets(result_df):
    pdf = result_df.toPandas().astype({"renta": float})
    brackets = pdf.groupby("bracket").agg(
        low=("renta", "min"), high=("renta", "max"), mean=("renta", "mean")
    )
    assert list(brackets.index) == list(range(1, min(4, pdf.renta.nunique()) + 1))
    assert all(
        lower.high < upper.low for lower, upper in pairwise(brackets.itertuples())
    )
    assert list(pdf.centre) == pytest.approx(list(brackets["mean"][pdf.bracket]))

    min_distances = [min(abs(income - brackets["mean"])) for income in pdf.renta]
    assert sum(
        abs(pdf.renta - pdf.centre) > np.array(min_distances) + 1e-3
    ) <= 0.01 * len(pdf)
    assert squared_error(pdf.renta, brackets.high) <= squared_error(
        pdf.renta, INCOME_LIMITS
    )


def customers(incomes):
    return [
        {"numrun": customer_id, "renta": income}
        for customer_id, income in enumerate(incomes)
    ]


def test_fitted_brackets_converge_and_are_no_worse_than_fixed_brackets(
    spark, any_extracts
):
    result_df = income_brackets_fitted(spark, any_extracts)
    non_null_incomes = connect_duckdb(any_extracts).sql(
        "SELECT numrun, renta FROM cliente WHERE renta NOTNULL"
    )
    assert index_by_key(result_df, "numrun", "renta") == dict(
        non_null_incomes.fetchall()
    )
    assert_valid_brackets(result_df)


@pytest.mark.parametrize(
    "incomes",
    [
        [7],
        [5, 5, None, 9_000_000, -3],
        ["0.01", "0.02", "0.03", "0.04"],
        [1_000_000] * 500 + [1, 2, 3],
        [*range(1_000_001, 1_003_000), 10**15],
    ],
    ids=["one", "three", "cents apart", "one dominant", "narrow with an outlier"],
)
def test_fitted_brackets_on_degenerate_incomes(spark, extracts, incomes):
    assert_valid_brackets(
        income_brackets_fitted(spark, extracts(cliente=customers(incomes)))
    )


def test_fitted_brackets_match_brute_force_optimum(spark, extracts):
    rng = random.Random(3)
    incomes = [round(rng.lognormvariate(13, 1)) for _ in range(25)]
    fitted_df = income_brackets_fitted(spark, extracts(cliente=customers(incomes)))
    error = sum(
        (float(income) - centre) ** 2
        for income, centre in values(fitted_df, "renta", "centre")
    )
    min_error = min(
        squared_error(incomes, limits) for limits in combinations(incomes, 3)
    )
    assert error == pytest.approx(min_error)


def test_stored_limits_assign_brackets_to_new_customers(spark, extracts, warehouse):
    data_dir = extracts(cliente=customers([10, 12, 100, 1_000, 10_000]))
    income_brackets_fitted(spark, data_dir, warehouse=warehouse)
    new_customers_df = read_extract(
        spark, extracts(cliente=customers([-1, 12, 999, 10**9])), "cliente"
    )
    assigned_df = assign_brackets(
        new_customers_df, warehouse.table("income_limits").read()
    )
    assert values(assigned_df, "bracket", "centre") == [
        (1, 11),
        (1, 11),
        (3, 1_000),
        (4, 10_000),
    ]


def area_under_roc(labels, scores):
    ranks = pd.Series(scores).rank()
    is_positive = np.array(labels)
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


LOAN_LENGTH_BASELINE_SQL = """
    WITH loans AS (
        SELECT *, fecha_entrega > fecha_termino AS late,
            fecha_termino::DATE - fecha_inicio::DATE AS days,
            fecha_inicio < '2024-07-01' AND fecha_entrega < '2024-07-01' AS learnt
        FROM prestamo WHERE days NOTNULL)
    SELECT prestamoid, late, coalesce(avg(late::INT) FILTER (learnt) OVER (PARTITION BY days),
        avg(late::INT) FILTER (learnt) OVER ())
    FROM loans QUALIFY fecha_inicio >= '2024-07-01' ORDER BY prestamoid
"""


@pytest.mark.parametrize("size", ["small_sample", "sample", "large_sample"])
def test_risk_holdout_auc_is_at_least_loan_length_baseline(spark, request, size):
    data_dir = request.getfixturevalue(size)
    risk_scores = index_by_key(late_return_risk(spark, data_dir), "prestamoid", "risk")
    labelled_rows = [
        row
        for row in connect_duckdb(data_dir).sql(LOAN_LENGTH_BASELINE_SQL).fetchall()
        if row[1] is not None
    ]
    loan_ids, labels, baseline_scores = zip(*labelled_rows)
    model_auc = area_under_roc(labels, [risk_scores[loan_id] for loan_id in loan_ids])
    assert model_auc >= area_under_roc(labels, baseline_scores)


@pytest.mark.usefixtures("large_table_paths")
def test_every_holdout_loan_is_scored(spark, any_extracts):
    actual = sorted(values(late_return_risk(spark, any_extracts)))
    expected = connect_duckdb(any_extracts).sql(LOAN_LENGTH_BASELINE_SQL).fetchall()
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(0 <= risk <= 1 for *_, risk in actual)


def test_risk_defaults_to_one_half_without_training_data(spark, extracts):
    data_dir = extracts(prestamo=[(1, None, None, "2024-08-01", "2024-08-08")])
    assert values(late_return_risk(spark, data_dir)) == [(1, None, 0.5)]


def test_returns_after_cutoff_do_not_leak_into_risk_scores(spark, extracts):
    tables = generate_edge_case_tables(seed=2)
    risk_scores = index_by_key(
        late_return_risk(spark, extracts(**tables)), "prestamoid", "risk"
    )
    for loan in tables["prestamo"]:
        if loan["prestamoid"] in risk_scores:
            loan["fecha_entrega"] = datetime(2020, 1, 1) + timedelta(
                days=10 * loan["prestamoid"]
            )
    rerun_scores = index_by_key(
        late_return_risk(spark, extracts(**tables)), "prestamoid", "risk"
    )
    assert rerun_scores == pytest.approx(risk_scores)


def test_stored_model_scores_without_refitting(spark, small_sample, warehouse):
    risk_scores = index_by_key(
        late_return_risk(spark, small_sample, warehouse=warehouse), "prestamoid", "risk"
    )
    loans_df, borrowers_df = (
        read_extract(spark, small_sample, table) for table in ("prestamo", "cliente")
    )
    scored_df = score_risk(loans_df, borrowers_df, warehouse.table("late_return_model"))
    assert index_by_key(scored_df, "prestamoid", "risk").items() >= risk_scores.items()


def test_rent_estimate_fits_linear_regression_per_property_type(
    spark, extracts, warehouse
):
    data_dir = extracts(
        propiedad=[
            *[
                (1, 1, 100, 20),
                (2, 1, 300, 30),
                (3, 1, None, 40),
                (4, 1, 0, 5),
                (5, 1, 50, 0),
            ],
            *[(6, 2, 100, "33.3"), (7, 2, 200, "33.3"), (8, 2, None, 70)],
            *[(9, 3, None, 10), (10, None, 100, 10)],
        ]
    )
    result_df = rent_estimate(spark, data_dir, warehouse=warehouse)
    assert index_by_key(
        result_df, "nro_propiedad", "training_rows", "estimated_rent"
    ) == {
        **{1: (2, 100), 2: (2, 300), 3: (2, 500), 4: (2, -200), 5: (2, None)},
        **{6: (2, 150), 7: (2, 150), 8: (2, 150), 9: (0, None), 10: (0, None)},
    }
    coefficients_df = warehouse.table("rent_lines").read()
    assert index_by_key(coefficients_df, "id_tipo_propiedad", "slope", "intercept") == {
        1: (20, -300),
        2: (0, 150),
    }
