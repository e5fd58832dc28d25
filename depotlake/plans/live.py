"""Streaming jobs replayed from stored tables in batches, restarting for each batch. Each returns its final table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from depotlake.session import temporary_default_settings
from depotlake.sources import storage
from depotlake.sources.tables import read_table
from depotlake.sources.workspace import unique_shared_path
from depotlake.streaming import notifications, orders, runs, waits
from depotlake.streaming.replay import replay


def _run_streaming_job(
    spark: SparkSession, data_dir: str, job: Callable[..., StreamingQuery], *tables: str
) -> str:
    """Replay the tables through a streaming job and return its output path."""
    base_dir = unique_shared_path(spark, "stream")
    input_dir, output_dir, checkpoint_dir = (
        storage.join(base_dir, name) for name in ("inbox", "output", "progress")
    )
    source_dfs = {name: read_table(spark, data_dir, name) for name in tables}
    # The streaming state does not outlive this run, so size its partitions to the cores currently available.
    with temporary_default_settings(
        spark,
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)},
    ):
        replay(
            source_dfs,
            input_dir,
            lambda *streams: job(*streams, output_dir, checkpoint_dir),
        )
    return output_dir


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue per order date and region, updating the totals for late-arriving lines."""
    path = _run_streaming_job(
        spark, data_dir, orders.stream_daily_revenue, "raw_order_lines"
    )
    return orders.daily_revenue_table(spark, path).read().drop("order_year")


def stream_current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order, reflecting its latest version."""
    path = _run_streaming_job(
        spark, data_dir, orders.stream_current_orders, "raw_order_lines"
    )
    return orders.current_orders(spark, path)


def stream_dispatch_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit exactly one load request per upload event."""
    path = _run_streaming_job(
        spark, data_dir, notifications.stream_dispatch_once, "upload_notifications"
    )
    return spark.read.schema(notifications.REQUEST_SCHEMA).parquet(path)


def stream_status_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and record statuses per hour."""
    path = _run_streaming_job(
        spark, data_dir, notifications.stream_status_per_hour, "upload_notifications"
    )
    return notifications.hourly_status_table(spark, path).read().drop("year")


def stream_settled_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each upload wait as settled, timed out or still open."""
    path = _run_streaming_job(
        spark, data_dir, waits.stream_settled_objects, "size_readings"
    )
    return (
        waits.waits_table(spark, path)
        .read()
        .drop("started_at", "last_sized", "start_month")
    )


def stream_upload_run_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each upload to the load runs that started within 15 minutes, keeping unmatched uploads."""
    path = _run_streaming_job(
        spark, data_dir, runs.stream_upload_run_match, "uploads", "load_runs"
    )
    runs.finalize_unmatched_uploads(read_table(spark, data_dir, "uploads"), path)
    return runs.matches_table(spark, path).read().drop("upload_month")
