"""Helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENT_JOBS = 6

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_jobs(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    at_most: int = CONCURRENT_JOBS,
) -> list[Result]:
    """Run `job` for each item with bounded concurrency, so straggler tasks do not leave the cluster idle."""
    return _map_in_threads(spark, job, items, min(max(at_most, 1), CONCURRENT_JOBS))


def map_single_task_jobs(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a single-task `job` for each item, like `map_jobs` but with up to one concurrent job per core."""
    return _map_in_threads(spark, job, items, spark.sparkContext.defaultParallelism)


def _map_in_threads(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    num_threads: int,
) -> list[Result]:
    with ThreadPoolExecutor(num_threads) as pool:
        # Wrap once per item so that each job has its own copy of the caller's job group and tags.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
