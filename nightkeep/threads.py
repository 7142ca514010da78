"""Run independent Spark actions concurrently to make use of idle executor cores."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Future[Result]]:
    """Run ``action`` on each item in a thread pool and return the completed futures by item."""
    with ThreadPoolExecutor() as pool:
        return {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run actions concurrently. Return results in order, or raise the first error in that order."""
    futures = map_concurrently(
        spark, lambda index: actions[index](), range(len(actions))
    )
    return [future.result() for future in futures.values()]
