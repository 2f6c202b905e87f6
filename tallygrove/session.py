"""Spark session helpers: creation, configuration, size estimates and concurrent execution."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_MAX_CONCURRENT_STEPS = 3

_BYTE_SIZE = re.compile(r"(-?[0-9]+)([kmgtp]?)b?")
_BYTE_UNITS = ("", "k", "m", "g", "t", "p")


def build_session(local: bool = False) -> SparkSession:
    """Start a session; unless ``local`` is set, master and sizing are left to ``spark-submit``."""
    builder = SparkSession.builder.appName("tallygrove")
    if local:
        builder = (
            builder.master("local[*]")
            .config("spark.driver.memory", os.environ.get("SPARK_DRIVER_MEMORY", "4g"))
            .config("spark.sql.shuffle.partitions", os.cpu_count() or 1)
            .config("spark.ui.enabled", "false")
            .config("spark.ui.showConsoleProgress", "false")
        )
    return builder.getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes; negative if disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = _BYTE_SIZE.fullmatch(setting.strip().lower()).groups()
    return int(number) * 1024 ** _BYTE_UNITS.index(unit)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, as used in join planning. No data is read."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_storage_memory_bytes(spark: SparkSession) -> int:
    """Return the application's current total on-heap storage memory, both used and free."""
    return sum(
        executor.totalOnHeapStorageMemory()
        for executor in spark._jsc.sc().statusTracker().getExecutorInfos()
    )


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], step_bytes: int = 0
) -> list[Any]:
    """Run independent ``steps`` concurrently to make use of idle executors, and return their results.

    If each step caches ``step_bytes``, concurrency is capped at what fits in storage memory to avoid cache eviction.
    """
    max_workers = (
        max(
            min(_MAX_CONCURRENT_STEPS, get_storage_memory_bytes(spark) // step_bytes), 1
        )
        if step_bytes
        else _MAX_CONCURRENT_STEPS
    )
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
