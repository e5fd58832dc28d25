"""Streaming jobs that process upload notifications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    isnull,
    lit,
    pmod,
    posexplode_outer,
    xxhash64,
    year,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from depotlake.functions.dates import hour_start
from depotlake.operators.notifications import (
    classify_notification_records,
    get_started_records,
)
from depotlake.sources.partitioned import PartitionedTable
from depotlake.streaming.runner import start, upsert_changes

REQUEST_SCHEMA = (
    "object_uri string, sequencer string, bucket_name string, object_key string"
)

# Number of salt buckets that an event's duplicates are spread across in the first deduplication stage.
DEDUPLICATION_BUCKETS = 64

_STATUS_COUNTS = {
    "started": "started",
    "ignored": "ignored",
    "skipped": "skipped",
    "error": "errors",
}
_HOURLY_STATUS_SCHEMA = """
    hour_start timestamp_ntz, messages bigint, empty_messages bigint, started bigint, ignored bigint,
    skipped bigint, errors bigint, year int"""


def stream_dispatch_once(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append one load request per upload event to ``path``, even if its notifications are duplicated or late.

    An event is keyed by its decoded object URI and a nullable sequencer. Deduplication state never expires,
    so size ``state_partitions`` for all events over the lifetime of the query.

    Streaming deduplication shuffles all duplicates of an event to one task. To limit skew, a first stage
    salted by message ID reduces even a hot key to a few rows.
    """
    event_keys = ["object_uri", "sequencer"]
    salt = pmod(xxhash64("message_id"), lit(DEDUPLICATION_BUCKETS))
    requests = (
        get_started_records(messages)
        .select(*event_keys, "bucket_name", "object_key", salt.alias("lane"))
        .dropDuplicates([*event_keys, "lane"])
        .drop("lane")
        .dropDuplicates(event_keys)
    )
    writer = requests.writeStream.format("parquet").option("path", path)
    return start(messages.sparkSession, writer, checkpoint, interval, state_partitions)


def hourly_status_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the status table, with one row per clock hour that has messages, partitioned by year."""
    return PartitionedTable(spark, path, _HOURLY_STATUS_SCHEMA, ["year"])


def stream_status_per_hour(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Upsert hourly message counts and per-status record counts into ``hourly_status_table``.

    ``empty_messages`` counts messages without records, including malformed ones. There is no watermark, so a
    late message still updates its hour; the state holds one row per hour.
    """
    statuses = posexplode_outer(
        classify_notification_records(col("payload"))["status"]
    ).alias("index", "status")
    hourly_counts = (
        messages.select(hour_start(col("received_at")).alias("hour_start"), statuses)
        .groupBy("hour_start")
        .agg(
            count_if(zeroifnull("index") == 0).alias("messages"),
            count_if(isnull("index")).alias("empty_messages"),
            *[
                count_if(col("status") == status).alias(name)
                for status, name in _STATUS_COUNTS.items()
            ],
        )
        .withColumn("year", year("hour_start"))
    )
    table = hourly_status_table(messages.sparkSession, path)
    return upsert_changes(
        hourly_counts, table, ["hour_start"], checkpoint, interval, state_partitions
    )
