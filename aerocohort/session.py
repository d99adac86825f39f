"""Spark session creation, configuration and task sizing."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# These settings do not affect results: the jobs return the same rows in any session.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Result buckets and feed inboxes contain many small files, so pack more into each task.
    "spark.sql.files.openCostInBytes": "1m",
    # A single study generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Target rows per task. This many full readings take about 100 MB of memory.
TASK_ROWS = 250_000

# Minimum rows per task when increasing parallelism to use idle cores.
_MIN_ROWS_PER_TASK = 10_000


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("aerocohort")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(options or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame, weight: float = 1) -> int:
    """Estimate the number of tasks needed for each partition of ``df`` to fit in memory.

    ``weight`` is the size of a row relative to one reading. This triggers a count, so ``df``
    should be materialised or cheap to compute.
    """
    weighted_rows = weight * df.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    return math.ceil(
        max(
            weighted_rows / TASK_ROWS, min(weighted_rows / _MIN_ROWS_PER_TASK, cores), 2
        )
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Streaming queries keep those they started with."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
