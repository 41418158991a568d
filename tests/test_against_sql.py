"""Compare each job that has reference SQL with DuckDB's result on the same extracts."""

import pytest

from pesoledger.jobs import JOBS, check_sql
from pesoledger.operators import codes
from tests.support import assert_same_as_sql, only_scalable_steps, get_physical_plan

JOBS_WITH_SQL = [name for name, job in JOBS.items() if check_sql(job)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_extracts(spark, sample, name):
    job = JOBS[name]
    assert assert_same_as_sql(job(spark, sample), check_sql(job), sample) > 0


@pytest.mark.usefixtures("large_table_paths")
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_with_large_table_paths(
    spark, awkward, configure, name
):
    configure("spark.sql.session.timeZone", "America/Santiago")
    job = JOBS[name]
    with only_scalable_steps(spark):
        assert assert_same_as_sql(job(spark, awkward), check_sql(job), awkward) > 0


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_empty_extracts(spark, empty, name):
    job = JOBS[name]
    assert_same_as_sql(job(spark, empty), check_sql(job), empty)


@pytest.mark.usefixtures("large_table_paths")
@pytest.mark.parametrize(
    "name", ["late_fines", "overdue_loans", "tenure_bonus_projection"]
)
def test_matches_sql_when_lookup_tables_exceed_broadcast_threshold(
    spark, awkward, monkeypatch, name
):
    monkeypatch.setattr(codes, "MAX_BROADCAST_BYTES", 0)
    result = JOBS[name](spark, awkward)
    assert "Broadcast" not in get_physical_plan(result)
    assert_same_as_sql(result, check_sql(JOBS[name]), awkward)
