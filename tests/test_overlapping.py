from threading import Barrier

import pytest

from pesoledger.plans.overlapping import run_concurrently


def test_steps_run_concurrently_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    start_barrier = Barrier(3, timeout=60)

    def run_step(num_rows):
        start_barrier.wait()
        return spark.range(num_rows).count(), sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "payroll")
    try:
        results = run_concurrently(spark, run_step, [3, 1, 2])
    finally:
        sc.setLocalProperty("owner", None)
    assert list(results.items()) == [
        (num_rows, (num_rows, "payroll")) for num_rows in (3, 1, 2)
    ]


def test_exception_is_raised_only_after_all_steps_finish(spark):
    row_counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            lambda step: row_counts.append(spark.range(6 // step).count()),
            range(4),
        )
    assert sorted(row_counts) == [2, 3, 6]
