"""Thread pool helpers for running work concurrently from the driver."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_PARALLEL_REQUESTS = 16

Item, Answer = TypeVar("Item"), TypeVar("Answer")


def parallel_map(func: Callable[[Item], Answer], items: Sequence[Item]) -> list[Answer]:
    """Apply ``func`` to each item concurrently. Intended for file system requests."""
    if len(items) < 2:
        return list(map(func, items))
    with ThreadPoolExecutor(_MAX_PARALLEL_REQUESTS) as pool:
        return list(pool.map(func, items))


@contextmanager
def overlapping(
    spark: SparkSession, steps: Iterable[Callable[[], Answer]], at_once: int
) -> Iterator[Iterator[Answer]]:
    """Run up to ``at_once`` Spark jobs concurrently and yield an iterator of their results in order.

    Overlapping jobs keeps cores busy while a job's last tasks finish. Jobs inherit the caller's
    job group, and any that have not started when the ``with`` block exits are cancelled.
    """
    pool = ThreadPoolExecutor(at_once)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        yield (future.result() for future in futures)
    finally:
        pool.shutdown(cancel_futures=True)


def run_jobs_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in order."""
    with overlapping(spark, steps, max(len(steps), 1)) as results:
        return list(results)
