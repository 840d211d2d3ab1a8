"""Submit independent Spark jobs concurrently so that small jobs don't leave executors idle."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

K = TypeVar("K")
V = TypeVar("V")
T = TypeVar("T")


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run the steps concurrently and return their results in input order.

    All steps finish before any exception is raised, so none keeps writing in the background.
    The steps inherit the caller's job group and scheduler pool.
    """
    if len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[K, V], T], items: Mapping[K, V]
) -> dict[K, T]:
    """Call ``func(key, value)`` concurrently for all items and return the results by key."""
    calls = (partial(func, key, value) for key, value in items.items())
    return dict(zip(items, run_concurrently(spark, *calls), strict=True))
