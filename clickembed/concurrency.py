"""Helpers for submitting independent Spark actions concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 4


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run actions concurrently so that stragglers do not leave the cluster idle. Return results in input order."""
    with meanwhile(spark, *actions) as futures:
        return [future.result() for future in futures]


@contextmanager
def meanwhile(
    spark: SparkSession, *actions: Callable[[], Any]
) -> Iterator[list[Future]]:
    """Run actions concurrently with the ``with`` block. Yield their futures and wait for them on exit."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        yield [pool.submit(_with_job_properties(spark, action)) for action in actions]


@contextmanager
def in_background(spark: SparkSession) -> Iterator[Callable[..., None]]:
    """Yield a function that submits actions to run sequentially on a background thread.

    Submitting again or exiting the block waits for the previous submission and re-raises its exception, if any.
    """
    pending = []

    def wait() -> None:
        if pending:
            pending.pop().result()

    def submit(*actions: Callable[[], Any]) -> None:
        wait()
        pending.append(
            pool.submit(
                _with_job_properties(spark, lambda: [action() for action in actions])
            )
        )

    with ThreadPoolExecutor(1) as pool:
        yield submit
        wait()


def _with_job_properties(
    spark: SparkSession, action: Callable[[], Any]
) -> Callable[[], Any]:
    """Wrap an action with its own copy of the caller's job properties, since Spark stores per-query state in them."""
    return inheritable_thread_target(spark)(action)
