"""Spark session creation and configuration helpers."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

TASK_ROWS_CONF = "spark.cohortree.taskRows"
"""Config key for the approximate per-task limit on rows from one group. Larger groups are split."""

_DEFAULT_TASK_ROWS = 100_000
_MIN_TASK_ROWS = 8
_TASK_CAPACITY_FACTOR = 2
"""Multiplier on the `TASK_ROWS_CONF` limit for tasks that sort or aggregate rows from many groups."""

_RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Listing one partition folder per year is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended config and any overrides. Your own session works too."""
    return (
        SparkSession.builder.appName("cohortree")
        .config(map={**_RECOMMENDED_CONF, **(overrides or {})})
        .getOrCreate()
    )


def clone_session(spark: SparkSession, values: Mapping[str, str]) -> SparkSession:
    """Clone the session with config overrides, so that they do not affect concurrent queries."""
    cloned_session = spark.newSession()
    for key, value in {**spark.conf.getAll, **values}.items():
        if cloned_session.conf.get(key, None) != value:
            cloned_session.conf.set(key, value)
    return cloned_session


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session config inside the block and restore it on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def task_rows(spark: SparkSession) -> int:
    """Return the approximate per-task limit on rows from one group."""
    row_limit = int(spark.conf.get(TASK_ROWS_CONF, str(_DEFAULT_TASK_ROWS)))
    if row_limit < _MIN_TASK_ROWS:
        raise ValueError(
            f"{TASK_ROWS_CONF} must be at least {_MIN_TASK_ROWS}, not {row_limit}"
        )
    return row_limit


def get_max_tasks(spark: SparkSession) -> int:
    """Return the maximum useful task count for a stage, unless its row count requires more; see `get_task_count`."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def get_task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that uses all cores and keeps the rows per task bounded as `row_count` grows.

    The session's shuffle partition count does not scale with the data, and adaptive execution coalesces
    partitions by compressed size, which may be a small fraction of their in-memory size.
    """
    return max(
        math.ceil(row_count / (_TASK_CAPACITY_FACTOR * task_rows(spark))),
        spark.sparkContext.defaultParallelism,
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes; negative if broadcasting is disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
