"""Concurrent submission of independent Spark actions, so straggler tasks don't leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run the actions in the caller's job group and staging scope, and return their results in order.

    If one fails, the others still finish before its error is raised, so nothing keeps writing in the background.
    """
    if len(actions) == 1:
        return [actions[0]()]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
