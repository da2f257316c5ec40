"""Submit independent Spark jobs concurrently, so that a small table does not leave the cluster idle."""

from collections import defaultdict
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to the items concurrently in the caller's job group. Raise the first error after all finish."""
    items = list(items)
    if len(items) < 2:
        return [func(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run zero-argument callables concurrently using :func:`map_concurrently`."""
    return map_concurrently(spark, lambda job: job(), jobs)


def once_per_name(func: Callable[[str], Result]) -> Callable[[str], Result]:
    """Memoize ``func`` with a lock per name, so concurrent callers wait for a result instead of recomputing it."""
    cached_func = cache(func)
    locks = defaultdict(Lock)

    def get_or_compute(name: str) -> Result:
        with locks[name]:
            return cached_func(name)

    return get_or_compute
