"""Concurrent execution of a job's independent steps."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run the steps concurrently so that a small step doesn't leave the cluster idle.

    All steps finish before the first failure is raised. Steps inherit the caller's context, so
    their scratch tables belong to the caller.
    """
    with ThreadPoolExecutor(len(steps) or 1) as pool:
        # Wrap each step separately so that it gets its own copy of Spark's local properties.
        wrapped_steps = [inheritable_thread_target(spark)(step) for step in steps]
        futures = [pool.submit(copy_context().run, step) for step in wrapped_steps]
    return [future.result() for future in futures]
