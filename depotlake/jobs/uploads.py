"""Jobs that load from the upload archive: ``uploads`` lists object versions and ``lines`` contains their text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnull,
    lit,
    when,
    zeroifnull,
)

from depotlake.functions.money import revenue
from depotlake.jobs.load import ParsedFiles, parse_lines
from depotlake.operators.joins import (
    broadcast_if_small,
    join_many_to_many,
    lookup_join,
    prepare_lookup_table,
)
from depotlake.operators.notifications import get_started_records
from depotlake.operators.routing import route_counts
from depotlake.operators.versions import (
    OBJECT_KEY_COLUMNS,
    VERSION_COLUMNS,
    get_latest_versions,
    get_uploaded_files,
    with_version_as_of,
)
from depotlake.quality.runs import RUNNING, SUCCEEDED
from depotlake.schema import STANDARD_CSV, CsvFormat
from depotlake.sources.lake import SalesLake
from depotlake.sources.tables import append_if_not_empty, read_parquet_or_empty
from depotlake.sources.workspace import materialize

FINISHED_FOLDER = "finished_uploads"
FINISHED_SCHEMA = """
    upload_id bigint, object_uri string, earlier_runs bigint, rejected boolean,
    dated_rows bigint, undated_rows bigint"""

APPLIED_FOLDER = "applied_versions"


def _parse_uploads(
    uploads: DataFrame, lines: DataFrame, csv_format: CsvFormat
) -> ParsedFiles:
    upload_ids = prepare_lookup_table(uploads.select("upload_id").distinct())
    return parse_lines(
        lookup_join(lines, upload_ids, ["upload_id"], "left_semi"),
        "upload_id",
        csv_format,
    )


def _with_load_results(
    loads: DataFrame, join_keys: Sequence[str], layouts: DataFrame, added_df: DataFrame
) -> DataFrame:
    """Add each load's ``rejected`` flag and the row counts and revenue written for it."""
    totals = added_df.groupBy(*join_keys).agg(*route_counts(), revenue())
    flagged_loads = lookup_join(
        loads, layouts.select("upload_id", "rejected"), ["upload_id"], "left"
    )
    defaults = {"rejected": False, "dated_rows": 0, "undated_rows": 0, "revenue": 0.0}
    return lookup_join(flagged_loads, totals, join_keys, "left").fillna(defaults)


def load_notified_uploads(
    lake: SalesLake,
    messages: DataFrame,
    uploads: DataFrame,
    lines: DataFrame,
    csv_format: CsvFormat = STANDARD_CSV,
) -> DataFrame:
    """Load the object version referenced by each started notification record and report the results per record.

    The ``outcome`` is ``loaded``, ``rejected`` or ``missing``; neither of the last two fails the job.
    A file referenced by two records is parsed once and appended twice.
    """
    record_keys = ["message_id", "record_no"]
    started_records = materialize(
        get_started_records(messages).select(*record_keys, "received_at", "object_uri")
    )
    requests = materialize(with_version_as_of(started_records, uploads, "received_at"))
    parsed = _parse_uploads(requests, lines, csv_format)
    loads = requests.dropna(subset="upload_id").select(
        *record_keys, "upload_id", col("received_at").alias("loaded_at")
    )
    change = lake.append(join_many_to_many(parsed.rows, loads, "upload_id"))
    outcome = (
        when(isnull("upload_id"), "missing")
        .when(col("rejected"), "rejected")
        .otherwise("loaded")
    )
    report = _with_load_results(
        requests, record_keys, parsed.layouts, lake.read(change.added)
    ).select(
        *record_keys,
        "object_uri",
        "upload_id",
        outcome.alias("outcome"),
        "dated_rows",
        "undated_rows",
        "revenue"
    )
    return materialize(report)


def find_pending_uploads(uploads: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the latest object versions that have no successful or in-progress run since they were uploaded."""
    latest_versions = get_uploaded_files(get_latest_versions(uploads)).select(
        "upload_id", "object_uri", "uploaded_at"
    )
    attempts = (
        lookup_join(runs, latest_versions, ["object_uri"])
        .filter(col("started_at") >= col("uploaded_at"))
        .groupBy("upload_id")
        .agg(
            count("*").alias("runs"),
            bool_or(col("run_state").isin(SUCCEEDED, RUNNING)).alias("covered"),
        )
    )
    return (
        lookup_join(latest_versions, attempts, ["upload_id"], "left")
        .filter(~coalesce("covered", lit(False)))
        .select("upload_id", "object_uri", zeroifnull("runs").alias("earlier_runs"))
    )


def resume_unloaded_uploads(
    lake: SalesLake,
    uploads: DataFrame,
    runs: DataFrame,
    lines: DataFrame,
    csv_format: CsvFormat = STANDARD_CSV,
) -> DataFrame:
    """Load each pending upload exactly once and return the lake's log of uploads finished by this job.

    Uploads already in the log are skipped. If the job is interrupted between writing rows and updating the log,
    the rerun replaces the rows already written for those uploads.
    """
    log_path = lake.side_folder(FINISHED_FOLDER)
    finished_df = read_parquet_or_empty(lake.spark, log_path, FINISHED_SCHEMA)
    pending_df = materialize(
        find_pending_uploads(uploads, runs).join(finished_df, "upload_id", "left_anti")
    )
    parsed = _parse_uploads(pending_df, lines, csv_format)
    change = lake.merge(pending_df, ["upload_id"], lambda existing_df: parsed.rows)
    results = _with_load_results(
        pending_df, ["upload_id"], parsed.layouts, lake.read(change.added)
    )
    return append_if_not_empty(
        materialize(results.select(*finished_df.columns)), log_path
    )


def replace_reuploaded_files(
    lake: SalesLake,
    uploads: DataFrame,
    lines: DataFrame,
    csv_format: CsvFormat = STANDARD_CSV,
) -> None:
    """Upsert a batch of uploads so that the lake contains only the latest accepted version of each object.

    A rejected version is ignored, and a version with no records deletes the object's rows. Applied versions
    are logged in a side table, because an empty version leaves no other trace. Batches can therefore arrive
    in any order, and reapplying one modifies no files. Superseded rows are deleted from storage where
    ``purge_superseded`` allows it.
    """
    log_path = lake.side_folder(APPLIED_FOLDER)
    incoming_df = get_uploaded_files(uploads).select(
        *OBJECT_KEY_COLUMNS, *VERSION_COLUMNS
    )
    applied_df = read_parquet_or_empty(lake.spark, log_path, incoming_df.schema)
    unapplied_df = materialize(
        incoming_df.join(applied_df.select("upload_id"), "upload_id", "left_anti")
    )
    parsed = _parse_uploads(unapplied_df, lines, csv_format)
    accepted_df = unapplied_df.join(
        parsed.layouts.filter("rejected"), "upload_id", "left_anti"
    )
    latest_versions = get_latest_versions(accepted_df.unionByName(applied_df))
    upserts = materialize(
        latest_versions.join(applied_df.select("upload_id"), "upload_id", "left_anti")
    )
    rows = lookup_join(
        parsed.rows,
        broadcast_if_small(upserts.select("upload_id", *OBJECT_KEY_COLUMNS)),
        ["upload_id"],
    )
    lake.merge(upserts, OBJECT_KEY_COLUMNS, lambda existing_df: rows)
    append_if_not_empty(upserts, log_path)
    lake.purge_superseded()
