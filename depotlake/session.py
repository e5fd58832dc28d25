"""SparkSession setup for the CLI, and context managers for temporary configuration overrides."""

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

# Maximum concurrent partition writers per task. Beyond this, the task falls back to sorting its remaining rows.
MAX_OPEN_FILES = 64

# Target row count for tasks that hold one key per row in memory, equivalent to a few hundred megabytes.
ROWS_PER_TASK = 2_000_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. The library also works in any other session."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Clean up unreferenced checkpoints, which would otherwise accumulate in a long-running stream.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Recording the Python call site of every expression doubles the time spent building plans.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("depotlake").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def temporary_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Like ``temporary_settings``, but skip keys that are already set in the session."""
    return temporary_settings(
        spark, {k: v for k, v in settings.items() if spark.conf.get(k, None) is None}
    )


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit parallel partition discovery to two tasks per core. Spark defaults to one per folder."""
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    return temporary_default_settings(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks)},
    )


def estimate_task_count(rows: DataFrame, min_tasks: int) -> int:
    """Count materialized rows and return the number of tasks needed for at most about ``ROWS_PER_TASK`` each."""
    return max(math.ceil(rows.count() / ROWS_PER_TASK), min_tasks)


def scaled_shuffle_partitions(rows: DataFrame) -> AbstractContextManager[None]:
    """Temporarily increase the shuffle partition count if the materialized ``rows`` require more tasks."""
    spark = rows.sparkSession
    conf_key = "spark.sql.shuffle.partitions"
    return temporary_settings(
        spark, {conf_key: str(estimate_task_count(rows, int(spark.conf.get(conf_key))))}
    )


def concurrent_output_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable concurrent output writers, so partitioned writes can skip the sort.

    By default, each task first sorts all its rows, uncompressed, by partition, even if it writes only one.
    """
    return temporary_default_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)}
    )
