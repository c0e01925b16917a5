"""Utilities for running independent Spark actions concurrently and shipping code to executors."""

from __future__ import annotations

import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently so that each can use cores the others leave idle.

    Results are returned in input order. Any exception is raised after all actions have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
