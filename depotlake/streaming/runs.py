"""Match uploads to subsequent load runs to detect uploads that were never processed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    isnull,
    lit,
    pmod,
    sequence,
    unix_micros,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from depotlake.functions.dates import event_time, month_number
from depotlake.operators.versions import get_uploaded_files
from depotlake.sources.partitioned import PartitionedTable
from depotlake.sources.workspace import materialize
from depotlake.streaming.runner import start_batch_sink

# A run matches an upload if it starts at most this many minutes after it.
MATCH_MINUTES = 15

JOIN_BUCKETS = 8

_MATCHES_SCHEMA = "upload_id bigint, run_id bigint, object_uri string, delay_seconds double, upload_month int"


def matches_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of upload-run pairs, partitioned by upload month. Unmatched uploads have a null ``run_id``."""
    return PartitionedTable(spark, path, _MATCHES_SCHEMA, ["upload_month"])


def _time_bucket(timestamp: Column) -> Column:
    return floor(unix_seconds(timestamp) / (MATCH_MINUTES * 60))


def _upload_month() -> Column:
    return month_number(col("uploaded_at")).alias("upload_month")


def match_runs(
    uploads: DataFrame,
    runs: DataFrame,
    max_disorder: str = "0 seconds",
    lanes: int = JOIN_BUCKETS,
) -> DataFrame:
    """Left join uploads to runs, in batch or streaming mode. ``max_disorder`` is the watermark delay for streams.

    The join key includes a time bucket, so an object's rows are compared only with rows close in time. To reduce
    skew from bursts, uploads are salted across ``lanes`` buckets and runs are replicated for each salt value.
    """
    upload_time = col("uploaded")
    start_time = col("started")
    salted_uploads = (
        get_uploaded_files(uploads)
        .select(
            "upload_id",
            "object_uri",
            "uploaded_at",
            event_time(col("uploaded_at")).alias("uploaded"),
        )
        .withColumns(
            {
                "slot": _time_bucket(upload_time),
                "lane": pmod(F.hash("upload_id"), lit(lanes)),
            }
        )
        .withWatermark("uploaded", max_disorder)
    )
    replicated_runs = (
        runs.select(
            "run_id",
            col("object_uri").alias("run_uri"),
            event_time(col("started_at")).alias("started"),
        )
        .withColumn(
            "run_slot",
            explode(array(_time_bucket(start_time) - 1, _time_bucket(start_time))),
        )
        .withColumn("run_lane", explode(sequence(lit(0), lit(lanes - 1))))
        .withWatermark("started", max_disorder)
    )
    join_conditions = [
        col("object_uri") == col("run_uri"),
        col("slot") == col("run_slot"),
        col("lane") == col("run_lane"),
        start_time >= upload_time,
        start_time <= upload_time + expr(f"INTERVAL {MATCH_MINUTES} MINUTES"),
    ]
    delay = (unix_micros(start_time) - unix_micros(upload_time)) / 1e6
    return salted_uploads.join(replicated_runs, join_conditions, "left").select(
        "upload_id",
        "run_id",
        "object_uri",
        delay.alias("delay_seconds"),
        _upload_month(),
    )


def stream_upload_run_match(
    uploads: DataFrame,
    runs: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = None,
    max_disorder: str = "1 hour",
    state_partitions: int | None = None,
    lanes: int = JOIN_BUCKETS,
) -> StreamingQuery:
    """Append one row per matching upload-run pair and one per unmatched upload to ``matches_table``.

    An upload is emitted as unmatched once both streams have advanced ``max_disorder`` past its match window. Rows
    that arrive later are left to ``reconcile_matches``. ``lanes`` must not change for a given checkpoint.
    """
    table = matches_table(uploads.sparkSession, path)
    matches = match_runs(uploads, runs, max_disorder, lanes)
    return start_batch_sink(
        matches,
        table,
        table.append,
        checkpoint,
        interval,
        state_partitions=state_partitions,
    )


def reconcile_matches(uploads: DataFrame, runs: DataFrame, path: str) -> DataFrame:
    """Backfill and return matches missed due to late data, and delete the unmatched rows they invalidate.

    Call this after the stream has caught up and stopped, passing the rows that it has read.
    """
    table = matches_table(uploads.sparkSession, path)
    table.recover()
    matches = match_runs(uploads, runs).dropna(subset="run_id")
    late_matches = materialize(
        matches.join(table.read(), ["upload_id", "run_id"], "left_anti")
    )
    stale_unmatched = (
        table.read().filter(isnull("run_id")).join(matches, "upload_id", "left_semi")
    )
    changes = materialize(late_matches.unionByName(stale_unmatched))
    table.merge(
        changes,
        ["upload_id", "upload_month"],
        lambda existing: existing.dropna(subset="run_id").unionByName(late_matches),
    )
    return late_matches


def finalize_unmatched_uploads(uploads: DataFrame, path: str) -> None:
    """Record pending uploads as unmatched after both streams end, since the watermark will never pass them."""
    table = matches_table(uploads.sparkSession, path)
    table.recover()
    pending = get_uploaded_files(uploads).join(
        table.read().select("upload_id").distinct(), "upload_id", "left_anti"
    )
    table.append(pending.select("upload_id", "object_uri", _upload_month()))
