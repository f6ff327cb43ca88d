"""Timing and concurrent submission of Spark jobs."""

import logging
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

Item = TypeVar("Item")
Result = TypeVar("Result")
_MAX_CONCURRENT_JOBS = 8


@contextmanager
def timed(label: str) -> Iterator[None]:
    """Log the elapsed time of a block, even if it raises."""
    start_time = time.perf_counter()
    try:
        yield
    finally:
        log.info("%s took %.2f s", label, time.perf_counter() - start_time)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent jobs in a thread pool so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
