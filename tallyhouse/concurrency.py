"""Helpers for running independent Spark jobs concurrently to improve executor utilization."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cached_property
from threading import RLock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently[T](
    spark: SparkSession, tasks: Iterable[Callable[[], T]]
) -> list[T]:
    """Run tasks in threads that inherit the caller's job group and return the results in order."""
    wrapped_tasks = [inheritable_thread_target(spark)(task) for task in tasks]
    with ThreadPoolExecutor(len(wrapped_tasks)) as pool:
        futures = [pool.submit(copy_context().run, task) for task in wrapped_tasks]
        return [future.result() for future in futures]


class locked_cached_property(cached_property):
    """A thread-safe cached property that is computed only once, even under concurrent access."""

    def __get__(self, instance, owner=None):
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", RLock()):
            return super().__get__(instance, owner)
