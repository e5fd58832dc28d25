"""Checks on the load runs requested by the upload handler and executed by the scheduler."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    explode,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from depotlake.functions.dates import seconds_between
from depotlake.operators.joins import lookup_join
from depotlake.operators.notifications import get_started_records
from depotlake.operators.ordered import as_of_join, with_ordered_window_columns
from depotlake.operators.quantiles import interpolated_percentile, rank_values
from depotlake.operators.settling import TIMEOUT_SECONDS, WAIT_KEYS, resolve_wait_states
from depotlake.operators.versions import get_uploaded_files, with_version_as_of
from depotlake.sources.workspace import materialize

# Run states reported by the scheduler.
SUCCEEDED = "SUCCEEDED"
RUNNING = "RUNNING"
FAILED_STATES = ("FAILED", "STOPPED", "TIMEOUT")

# Event name prefix for object store deletions, and key suffix pattern for plain or compressed CSV files.
REMOVAL_EVENT = "ObjectRemoved"
CSV_SUFFIX_PATTERN = r"(?i)\.csv(\.gz|\.bz2)?\z"


def _compute_peak_concurrency(finished_runs: DataFrame) -> DataFrame:
    """Compute the daily peak of concurrent runs at run start times, as a running total of starts minus ends."""
    deltas = explode(create_map("started_at", lit(1), "ended_at", lit(-1))).alias(
        "moment", "change"
    )
    net_deltas = (
        finished_runs.select(deltas)
        .groupBy("moment")
        .agg(
            F.sum("change").alias("net_change"),
            (F.max("change") > 0).alias("has_start"),
        )
    )
    return (
        with_ordered_window_columns(
            net_deltas, [], ["moment"], running={"under_way": "net_change"}
        )
        .filter("has_start")
        .groupBy(col("moment").cast("date").alias("run_date"))
        .agg(F.max("under_way").alias("peak_runs"))
    )


def load_run_health(runs: DataFrame) -> DataFrame:
    """Summarize run successes, failures, duration and concurrency per start date.

    ``reloads`` counts successful runs for objects that had already been loaded. Only runs with a positive
    duration count towards ``median_seconds`` and ``peak_runs``, the highest concurrency at the start of
    any of that day's runs.
    """
    runs = runs.withColumn("run_date", col("started_at").cast("date"))
    is_successful = col("run_state") == SUCCEEDED
    daily_stats = runs.groupBy("run_date").agg(
        count("*").alias("runs"),
        count_if(is_successful).alias("succeeded"),
        count_if(col("run_state").isin(*FAILED_STATES)).alias("failed"),
    )
    first_loads = (
        runs.filter(is_successful)
        .groupBy("object_uri")
        .agg(F.min("run_date").alias("run_date"))
        .groupBy("run_date")
        .agg(count("*").alias("first_loads"))
    )
    finished_runs = runs.withColumn(
        "seconds", seconds_between(col("started_at"), col("ended_at"))
    ).filter("seconds > 0")
    median_durations = (
        rank_values(finished_runs, ["run_date"], "seconds")
        .groupBy("run_date")
        .agg(interpolated_percentile("seconds", 50).alias("median_seconds"))
    )
    for metrics in (
        first_loads,
        median_durations,
        _compute_peak_concurrency(finished_runs),
    ):
        daily_stats = daily_stats.join(metrics, "run_date", "left")
    return daily_stats.select(
        "run_date",
        "runs",
        "succeeded",
        "failed",
        (col("succeeded") - zeroifnull("first_loads")).alias("reloads"),
        "median_seconds",
        zeroifnull("peak_runs").alias("peak_runs"),
    )


def trace_uploads(
    uploads: DataFrame, messages: DataFrame, runs: DataFrame
) -> DataFrame:
    """Trace each uploaded file through the ingestion pipeline and report the stage it reached.

    Notification records and runs are attributed to the object version that was current at the time.
    ``finding`` is ``unannounced``, ``not_started``, ``failed``, ``running``, ``loaded``, or
    ``loaded_again`` if multiple runs succeeded and so duplicated the file's rows.
    """
    notification_events = get_started_records(messages).select(
        "message_id", "object_uri", col("received_at").alias("moment")
    )
    run_events = runs.select(
        "run_id",
        "object_uri",
        col("started_at").alias("moment"),
        "run_state",
        "ended_at",
    )
    events = materialize(
        run_events.unionByName(notification_events, allowMissingColumns=True)
    )
    state = col("run_state")
    progress = (
        with_version_as_of(events, uploads, "moment")
        .groupBy("upload_id")
        .agg(
            count_if(state.isNull()).alias("notifications"),
            count(state).alias("runs"),
            count_if(state == SUCCEEDED).alias("succeeded"),
            count_if(state == RUNNING).alias("running"),
            F.min(when(state == SUCCEEDED, col("ended_at"))).alias("loaded_at"),
        )
    )
    finding = (
        when(col("succeeded") > 1, "loaded_again")
        .when(col("succeeded") == 1, "loaded")
        .when(col("running") > 0, "running")
        .when(col("runs") > 0, "failed")
        .when(col("notifications") > 0, "not_started")
        .otherwise("unannounced")
    )
    uploads_with_progress = get_uploaded_files(uploads).join(
        progress, "upload_id", "left"
    )
    return uploads_with_progress.select(
        "upload_id",
        "object_uri",
        *[
            zeroifnull(name).alias(name)
            for name in ("notifications", "runs", "succeeded")
        ],
        seconds_between(col("uploaded_at"), col("loaded_at"))
        .cast("double")
        .alias("seconds_to_load"),
        finding.alias("finding"),
    )


def premature_loads(
    runs: DataFrame, readings: DataFrame, timeout_seconds: float = TIMEOUT_SECONDS
) -> DataFrame:
    """Find runs that started before their upload was confirmed complete and may have loaded a partial file.

    Each run is as-of joined to its object's latest wait at the run's start, with ties going to the highest
    ``wait_id``. ``finding`` is ``unchecked`` if there is no such wait, ``timed_out`` or ``open`` if the
    wait never settled, and ``too_early`` if it settled ``seconds_early`` seconds after the run started.
    """
    waits = resolve_wait_states(readings, timeout_seconds).select(
        *WAIT_KEYS, "started_at", "wait_state", "decided_at"
    )
    seconds_early = seconds_between(col("started_at"), col("decided_at")).cast("double")
    finding = (
        when(isnull("wait_id"), "unchecked")
        .when(col("wait_state") != "settled", col("wait_state"))
        .when(seconds_early > 0, "too_early")
    )
    return (
        as_of_join(runs.drop("ended_at"), waits, ["object_uri"], "started_at")
        .withColumn("finding", finding)
        .dropna(subset="finding")
        .withColumn("seconds_early", when(col("finding") == "too_early", seconds_early))
        .select(
            "run_id", "object_uri", "run_state", "wait_id", "finding", "seconds_early"
        )
    )


def needless_load_requests(messages: DataFrame) -> DataFrame:
    """Find notification records that trigger a load which can only fail, ingest invalid data or duplicate a file.

    The handler does not filter by event type or key suffix, and this check shows the cost. ``reason`` is
    the first match among ``removal``, ``empty``, ``not_csv`` and ``repeat`` (same object URI and
    sequencer as an earlier record).
    """
    event_keys = ["object_uri", "sequencer"]
    arrival_order = struct("received_at", "message_id", "record_no")
    load_requests = materialize(
        get_started_records(messages).drop("bucket_name", "object_key")
    )
    reason = (
        when(col("event_name").startswith(REMOVAL_EVENT), "removal")
        .when(col("size_bytes") == 0, "empty")
        .when(~col("object_uri").rlike(CSV_SUFFIX_PATTERN), "not_csv")
        .when(arrival_order > col("first_arrival"), "repeat")
    )
    return (
        lookup_join(
            load_requests,
            load_requests.groupBy(*event_keys).agg(
                F.min(arrival_order).alias("first_arrival")
            ),
            event_keys,
        )
        .select("message_id", "record_no", "object_uri", reason.alias("reason"))
        .dropna(subset="reason")
    )
