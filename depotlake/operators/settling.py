"""Detect upload completion from successive size readings.

An upload has settled once a size reading is positive and equals the previous non-null size. Size
stability is checked before the timeout, so the first reading after the deadline can still settle it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from depotlake.functions.dates import seconds_between
from depotlake.operators.joins import lookup_join
from depotlake.operators.ordered import with_ordered_window_columns
from depotlake.operators.versions import get_uploaded_files

WAIT_KEYS = ("wait_id", "object_uri")
READING_COLUMNS = ("observed_at", "reading_id", "size_bytes")

# Time allowed for an upload's size to stabilize, measured from its first size reading.
TIMEOUT_SECONDS = 30


def _get_eligible_readings(readings_df: DataFrame, timeout_seconds: float) -> DataFrame:
    """Return each wait's deduplicated readings up to its deadline, plus the first one after it, flagged ``late``."""
    start_times_df = readings_df.groupBy(*WAIT_KEYS).agg(
        F.min("observed_at").alias("started_at")
    )
    is_late = seconds_between(col("started_at"), col("observed_at")) > timeout_seconds
    return (
        lookup_join(readings_df, start_times_df, WAIT_KEYS)
        .groupBy(*WAIT_KEYS, is_late.alias("late"), when(~is_late, col("reading_id")))
        .agg(F.min(struct(*READING_COLUMNS)).alias("reading"))
        .select(*WAIT_KEYS, "late", "reading.*")
    )


def resolve_wait_states(
    readings_df: DataFrame, timeout_seconds: float = TIMEOUT_SECONDS
) -> DataFrame:
    """Return one row per wait, with a ``wait_state`` of ``settled``, ``timed_out`` or ``open``.

    ``decided_at`` is the timestamp of the reading that ended the wait, ``size_bytes`` is the stable size
    and ``readings`` is the number of checks it took. ``started_at`` and ``last_sized`` (the latest
    reading with a non-null size) are the only state needed to resume an open wait.
    """
    windowed_df = with_ordered_window_columns(
        _get_eligible_readings(readings_df, timeout_seconds).withColumn("one", lit(1)),
        WAIT_KEYS,
        ["observed_at", "reading_id"],
        running={"position": "one"},
        previous={"previous_size": "size_bytes"},
    )
    size = col("size_bytes")
    is_size_stable = (size > 0) & (size == col("previous_size"))
    waits_df = windowed_df.groupBy(*WAIT_KEYS).agg(
        F.min(when(is_size_stable, struct("position", "observed_at", size))).alias(
            "settling"
        ),
        F.max(when(col("late"), col("observed_at"))).alias("timed_out_at"),
        count("*").alias("counted"),
        F.min("observed_at").alias("started_at"),
        F.max(when(size.isNotNull(), struct(*READING_COLUMNS))).alias("last_sized"),
    )
    wait_state = when(isnotnull("settling"), "settled").when(
        isnotnull("timed_out_at"), "timed_out"
    )
    return waits_df.select(
        *WAIT_KEYS,
        wait_state.otherwise("open").alias("wait_state"),
        coalesce("settling.observed_at", "timed_out_at").alias("decided_at"),
        "settling.size_bytes",
        coalesce("settling.position", "counted").alias("readings"),
        "started_at",
        "last_sized",
    )


def settled_objects(
    readings_df: DataFrame, timeout_seconds: float = TIMEOUT_SECONDS
) -> DataFrame:
    """Return the upload's completion status, completion time, final size and reading count for each wait."""
    is_settled = col("wait_state") == "settled"
    return resolve_wait_states(readings_df, timeout_seconds).select(
        *WAIT_KEYS,
        is_settled.alias("settled"),
        when(is_settled, col("decided_at")).alias("settled_at"),
        "size_bytes",
        "readings",
    )


def find_pending_uploads(uploads_df: DataFrame, waits_df: DataFrame) -> DataFrame:
    """Return the ``object_uri`` of each object with no settled or timed-out wait since its latest upload."""
    latest_uploads_df = (
        get_uploaded_files(uploads_df)
        .groupBy("object_uri")
        .agg(F.max("uploaded_at").alias("uploaded_at"))
    )
    end_times_df = waits_df.groupBy("object_uri").agg(
        F.max("decided_at").alias("ended_at")
    )
    is_pending = isnull("ended_at") | (col("ended_at") < col("uploaded_at"))
    return (
        latest_uploads_df.join(end_times_df, "object_uri", "left")
        .filter(is_pending)
        .select("object_uri")
    )
