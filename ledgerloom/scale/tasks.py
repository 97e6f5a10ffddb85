"""Helpers for running Spark jobs concurrently, repartitioning, and shipping Python code to executors."""

import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run the jobs concurrently, so small ones use cores that large ones leave idle, and return results in order."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key into the full shuffle partition count, for data that is far larger in memory than on disk.

    Without an explicit count, AQE coalesces partitions by compressed size, and the coalesced partitions would spill.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
