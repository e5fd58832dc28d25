"""Ingest files from object store notifications. Needs no directory listing, so it scales to any store size."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from depotlake.jobs.load import (
    MISSING,
    REJECTED,
    UNREADABLE,
    compute_file_totals,
    load_listed_files,
)
from depotlake.operators.notifications import get_started_records
from depotlake.schema import STANDARD_CSV, CsvFormat
from depotlake.sources.lake import SalesLake
from depotlake.sources.partitioned import PartitionedTable
from depotlake.sources.tables import empty_dataframe
from depotlake.sources.workspace import materialize
from depotlake.streaming.runner import start_batch_sink

NOTIFIED_OBJECTS_DIR = "announced_objects"
WAITING, FAILED = "waiting", "failed"

_NOTIFIED_OBJECTS_SCHEMA = """
    object_uri string, announcements bigint, source_file string, outcome string, error_text string, waiting int"""


@dataclass(frozen=True)
class LandingStore:
    """Configuration for resolving the paths of notified objects and detecting pending uploads.

    ``locate`` maps an ``object_uri`` to its full path. ``unfinished`` is called before each batch and returns the
    ``object_uri`` values still being uploaded; see ``find_pending_uploads``. If unset, all uploads count as complete.
    """

    locate: Callable[[Column], Column] = lambda object_uri: object_uri
    unfinished: Callable[[], DataFrame] | None = None
    csv_format: CsvFormat = STANDARD_CSV


def _notified_objects_table(lake: SalesLake) -> PartitionedTable:
    """Return the state table, with one row per object. Partitioned by ``waiting``, as every batch reads those rows."""
    return PartitionedTable(
        lake.spark,
        lake.side_folder(NOTIFIED_OBJECTS_DIR),
        _NOTIFIED_OBJECTS_SCHEMA,
        ["waiting"],
    )


def _load_ready_objects(
    lake: SalesLake,
    store: LandingStore,
    records: DataFrame,
    change_name: str | None = None,
) -> None:
    """Load the newly notified and previously waiting objects that are ready, and record the outcomes.

    Outcomes are committed last. If the job stops before then, the same files are reloaded and replace their own rows.
    """
    table = _notified_objects_table(lake)
    table.recover()
    waiting = (
        table.read()
        .filter(col("waiting") == 1)
        .select("object_uri", lit(0).alias("new"))
    )
    candidates = (
        waiting.union(records.select("object_uri", lit(1)))
        .groupBy("object_uri")
        .agg(F.sum("new").alias("new"))
    )
    candidates = materialize(
        candidates.withColumn("source_file", store.locate(col("object_uri")))
    )
    if candidates.isEmpty():
        return
    ready = (
        candidates.join(store.unfinished(), "object_uri", "left_anti")
        if store.unfinished
        else candidates
    )
    paths = ready.select("source_file").repartition(
        lake.spark.sparkContext.defaultParallelism
    )
    load_results = load_listed_files(lake, paths, store.csv_format, replace=True).files

    def with_outcomes(existing: DataFrame) -> DataFrame:
        outcome = col("outcome")
        with_counts = candidates.join(
            existing.select("object_uri", "announcements"), "object_uri", "left"
        )
        return (
            with_counts.join(load_results, "source_file", "left")
            .fillna({"outcome": WAITING})
            .select(
                "object_uri",
                (zeroifnull("announcements") + col("new")).alias("announcements"),
                "source_file",
                when(outcome.isin(REJECTED, UNREADABLE), FAILED)
                .otherwise(outcome)
                .alias("outcome"),
                when(outcome != MISSING, col("error_text")).alias("error_text"),
                (outcome == WAITING).cast("int").alias("waiting"),
            )
        )

    table.merge(candidates, ["object_uri"], with_outcomes, change_name)


def ingest_on_notification(
    lake: SalesLake,
    messages: DataFrame,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    store: LandingStore = LandingStore(),
) -> StreamingQuery:
    """Load each file referenced by a stream of upload notifications, once its upload is complete.

    A file's rows replace any previously loaded from its path, so a redelivered message creates no duplicates and a
    corrected upload takes effect. Objects that are not ready wait for the next batch or ``load_waiting_objects``.
    Waiting, missing and failed objects do not block the others; ``read_notified_objects`` lists them all.
    """
    records = get_started_records(messages).select("object_uri")
    return start_batch_sink(
        records,
        _notified_objects_table(lake),
        lambda batch, name: _load_ready_objects(lake, store, batch, name),
        checkpoint_dir,
        trigger_interval,
    )


def load_waiting_objects(lake: SalesLake, store: LandingStore) -> None:
    """Load the waiting objects whose upload has since completed. Run only while the stream is stopped."""
    _load_ready_objects(lake, store, empty_dataframe(lake.spark, "object_uri string"))


def read_notified_objects(lake: SalesLake) -> DataFrame:
    """Return each object's notification count (``announcements``), latest ``outcome`` and totals in the lake.

    The outcome is ``loaded``, ``waiting``, ``missing`` or ``failed``; failed objects also have an ``error_text``.
    """
    return compute_file_totals(
        lake, _notified_objects_table(lake).read().drop("waiting")
    )
