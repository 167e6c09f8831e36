"""Spark session setup for the CLI and the tests."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

TASK_ROWS_SETTING = "spark.trackspark.taskRows"
TASK_ROWS = 250_000

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # These reduce planning time. A single feature run generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the library's jobs. These settings do not affect results."""
    builder = SparkSession.builder.appName("trackspark").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def default_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for a wide transformation in this session."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows for one task to sort."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))


def task_count_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return the number of tasks needed for ``n_rows`` rows so that each task can sort its partition in memory."""
    return max(math.ceil(n_rows / rows_per_task(spark)), 1)
