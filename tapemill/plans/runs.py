"""Shared job utilities: run IDs and concurrent execution of independent writes."""

from collections.abc import Callable
from concurrent.futures import Future
from contextvars import copy_context
from datetime import UTC, datetime
from typing import Any

from pyspark import InheritableThread
from pyspark.sql import SparkSession


def run_id(now: datetime) -> str:
    """Return the run ID for a timestamp. A run that reuses a timestamp is treated as a retry."""
    return f"run-{now.astimezone(UTC):%Y%m%dT%H%M%S}"


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle.

    Waits for all actions to finish, then returns their results or raises the first error, in argument order.
    """

    def run_action(action: Callable[[], Any], future: Future) -> None:
        try:
            future.set_result(action())
        except BaseException as error:
            future.set_exception(error)

    futures = [Future() for _ in actions]
    threads = [
        InheritableThread(copy_context().run, args=(run_action, *pair), session=spark)
        for pair in zip(actions, futures)
    ]
    for thread in threads:
        thread.start()
    for thread in threads:
        thread.join()
    return [future.result() for future in futures]
