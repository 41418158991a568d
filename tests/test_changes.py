"""Test that named change logs remove the need to retain superseded table versions."""

import shutil
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from pesoledger.jobs import JOBS, check_sql
from pesoledger.sources.changes import TrackedTable
from pesoledger.sources.tables import Batch, StoredTable
from pesoledger.sources.warehouse import Warehouse
from tests.stopping import SimulatedCrash, stopping
from tests.support import assert_same_as_sql, create_df, values


def run_retention(warehouse):
    for commits_dir in list(Path(warehouse.folder).glob("**/_commits")):
        for unused_dir in StoredTable(
            warehouse.spark, str(commits_dir.parent)
        ).unused_folders():
            shutil.rmtree(unused_dir)


@pytest.fixture
def prices(spark):
    warehouse = Warehouse.scratch(spark)
    rows = [(1, 10, "a"), (2, None, "b"), (3, 30, "c")]
    warehouse.rebuild(
        "prices", create_df(spark, "id int, price int, note string", rows)
    )
    return TrackedTable(warehouse, "prices", "id")


def create_steps_df(spark, *rows):
    return create_df(spark, "id int, step int", rows)


def test_reconstructs_previous_snapshots_from_change_logs(spark, prices):
    increased_price = col("price") + col("step")
    snapshots = [sorted(values(prices.read()))]
    for name, source_df, assignments in [
        (
            "spring",
            create_steps_df(spark, (1, 1), (2, 1), (9, 1)),
            {"price": increased_price},
        ),
        (
            "autumn",
            create_steps_df(spark, (1, None), (3, 0)),
            {"price": increased_price, "note": lit("new")},
        ),
    ]:
        for _ in range(2):
            prices.update(source_df, Batch(name), **assignments)
        snapshots.append(sorted(values(prices.read())))
    run_retention(prices.warehouse)

    assert snapshots[2] == [(1, None, "new"), (2, None, "b"), (3, 30, "new")]
    for index, name in enumerate(["spring", "autumn"]):
        assert sorted(values(prices.before(Batch(name)))) == snapshots[index]
        assert sorted(values(prices.after(Batch(name)))) == snapshots[index + 1]
    assert sorted(values(prices.before(Batch("winter")))) == snapshots[2]
    changes_df = spark.newSession().table(
        f"{prices.warehouse.namespace}.prices_changes_spring"
    )
    assert sorted(values(changes_df, "id", "old_price", "new_price")) == [
        (1, 10, 11),
        (2, None, None),
    ]


@pytest.mark.parametrize(("commits", "final"), [(0, 12), (1, 12), (2, 11)])
def test_retry_after_crash_keeps_change_log_and_table_consistent(
    spark, prices, commits, final
):
    increased_price = col("price") + col("step")
    batch = Batch("spring")
    with stopping(after_commits=commits), pytest.raises(SimulatedCrash):
        prices.update(create_steps_df(spark, (1, 1)), batch, price=increased_price)
    assert not spark.catalog.tableExists(
        f"{prices.warehouse.namespace}.prices_changes_spring"
    )
    prices.update(create_steps_df(spark, (1, 2)), batch, price=increased_price)
    assert values(prices.changes(batch)) == [(1, 10, final)]
    assert min(values(prices.read())) == (1, final, "a")


def test_rejects_change_log_name_collision(spark, prices):
    prices.update(create_steps_df(spark), Batch("a-b"), price=lit(0))
    with pytest.raises(ValueError, match="record of an earlier update"):
        prices.update(create_steps_df(spark), Batch("a b"), price=lit(0))


def test_consulting_close_does_not_require_superseded_versions(
    spark, awkward, warehouse
):
    def assert_matches_sql_after_retention(name):
        run_retention(warehouse)
        result = JOBS[name](spark, awkward, warehouse=warehouse)
        assert assert_same_as_sql(result, check_sql(JOBS[name]), awkward) > 0

    for name in ("apply_salary_raise", "consulting_close_run", "consulting_close_run"):
        assert_matches_sql_after_retention(name)
    JOBS["apply_salary_raise"](
        spark, awkward, as_of=datetime(2026, 6, 1), warehouse=warehouse
    )
    assert_matches_sql_after_retention("salary_raise_changes")


def test_restatement_does_not_require_superseded_versions(spark, awkward, warehouse):
    job = JOBS["late_booking_restatement"]
    for _ in range(2):
        assert assert_same_as_sql(
            job(spark, awkward, warehouse=warehouse), check_sql(job), awkward
        )
        run_retention(warehouse)
