"""Submit independent Spark actions concurrently to use cores that would otherwise sit idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Key], Result],
    keys: Iterable[Key],
    workers: int = 12,
) -> dict[Key, Result]:
    """Map ``func`` over the keys in a thread pool, preserving order. Threads inherit the caller's job group and tags."""
    with ThreadPoolExecutor(workers) as pool:
        # Wrap the function once per key; otherwise the threads would share one mutable set of job properties.
        futures = {
            key: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), key
            )
            for key in keys
        }
        return {key: future.result() for key, future in futures.items()}


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent actions concurrently and return their results in input order."""
    return list(map_concurrently(spark, lambda action: action(), actions).values())
