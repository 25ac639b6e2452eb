"""SparkSession setup for the CLI, and job utilities that work with any session."""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from threading import Lock
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

# These defaults are not required for correctness. Cluster configuration takes precedence.
_PREFERRED = {
    "spark.sql.session.timeZone": "UTC",
    # Sales data compresses well, so even a file of a few megabytes benefits from several tasks.
    "spark.sql.files.openCostInBytes": str(1024 * 1024),
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_AT_START = {
    "spark.ui.enabled": "false",
    # Capturing the call site of each column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

ROWS_PER_TASK = 1_000_000
BYTES_PER_TASK = 16 * 1024 * 1024
_TASK_SIZES = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

_settings_lock = Lock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_settings: dict[tuple[SparkSession, str], str] = {}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession, with ``settings`` overriding the cluster configuration."""
    builder = SparkSession.builder.appName("tillwise").config(map=_AT_START)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in _PREFERRED.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a setting, restoring it when the last context using it exits."""
    ref_key = (spark, key)
    with _settings_lock:
        if not _setting_ref_counts[ref_key]:
            _original_settings[ref_key] = spark.conf.get(key)
            spark.conf.set(key, value)
        _setting_ref_counts[ref_key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _setting_ref_counts[ref_key] -= 1
            if not _setting_ref_counts[ref_key]:
                del _setting_ref_counts[ref_key]
                spark.conf.set(key, _original_settings.pop(ref_key))


def get_max_parallelism(spark: SparkSession) -> int:
    """Return the partition count for stages that are expensive relative to their input size.

    Adaptive query execution coalesces small partitions unless the count is set explicitly.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


@contextmanager
def bounded_tasks(spark: SparkSession, row_count: int) -> Iterator[None]:
    """Temporarily cap partition sizes and scale the shuffle partition count with ``row_count``.

    Spark sizes partitions by compressed bytes. A sales line compresses to a few bytes, so a default
    task would sort or aggregate tens of millions of rows. Stricter session settings are preserved.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    settings = {
        key: min(parse_bytes(spark.conf.get(key)), BYTES_PER_TASK)
        for key in _TASK_SIZES
    }
    partitions_key = "spark.sql.shuffle.partitions"
    settings[partitions_key] = max(
        int(spark.conf.get(partitions_key)), math.ceil(row_count / ROWS_PER_TASK)
    )
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(session_setting(spark, key, str(value)))
        yield


@contextmanager
def unsorted_joins(spark: SparkSession) -> Iterator[None]:
    """Temporarily prefer shuffled hash joins, which hash the small side and stream the other.

    A sort-merge join sorts both sides, so each task buffers all its sales lines. Spark still uses
    sort-merge unless every build-side partition is measured to be within the target partition size.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    threshold_key = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
    size = str(min(parse_bytes(spark.conf.get(size_key)), BYTES_PER_TASK))
    with session_setting(spark, size_key, size), session_setting(
        spark, threshold_key, size
    ):
        yield


def register_pickle_by_value() -> None:
    """Pickle this package's functions by value so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that small stages do not leave cores idle.

    Returns the results in input order. An exception is raised only after all steps have finished.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
