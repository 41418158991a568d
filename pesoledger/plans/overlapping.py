"""Concurrent execution of a job's independent steps."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Enough to keep the executors busy while one step plans, commits or waits for its last task.
MAX_CONCURRENT_STEPS = 4

Step = TypeVar("Step")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    run_step: Callable[[Step], Result],
    steps: Iterable[Step],
    max_workers: int = MAX_CONCURRENT_STEPS,
) -> dict[Step, Result]:
    """Run the steps in a thread pool and return their results keyed by step, in input order.

    Steps inherit the caller's job group, so cancelling the group cancels them. If any fail, the
    first error in input order is raised after all have finished, so no write outlives the job.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        # Wrap each step separately, because threads must not share Spark local properties.
        futures = {
            step: pool.submit(inheritable_thread_target(spark)(run_step), step)
            for step in steps
        }
    return {step: future.result() for step, future in futures.items()}
