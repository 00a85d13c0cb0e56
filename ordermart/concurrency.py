"""Submit independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

MAX_CONCURRENT_JOBS = 8


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run the steps concurrently and return their results in order.

    This lets one step use executors left idle by another. Steps inherit the caller's job group
    and scheduler pool. If a step fails, pending steps are cancelled and its exception propagates.
    """
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
