"""Run independent Spark jobs concurrently so that short or low-parallelism jobs do not leave executors idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 4


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], Any]]) -> list:
    """Run jobs in parallel under the caller's job group and scratch scope, and return their results in order.

    A failed job does not cancel the others. The first failure in input order is raised after all jobs finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
