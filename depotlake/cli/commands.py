"""CLI command handlers. Each handler's docstring is its help text, and any DataFrame it returns is its output."""

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, overlay

from depotlake.cli.choices import DATED_REPORTS, PLANS, REPORTS, STREAM_OPTIONS, STREAMS
from depotlake.functions.objects import STORE_SCHEME
from depotlake.jobs import compaction, deliveries, repair, summary, uploads
from depotlake.jobs.dispatch import dispatch_notifications, quarantine_notifications
from depotlake.jobs.export import export_sales_csv
from depotlake.jobs.load import (
    LoadReport,
    compute_file_totals,
    ingest_files,
    load_files,
    retry_failed_files,
)
from depotlake.jobs.migration import migrate_legacy_lake
from depotlake.operators.settling import find_pending_uploads
from depotlake.schema import CsvFormat
from depotlake.sources import storage
from depotlake.sources.csv_files import list_files
from depotlake.sources.lake import SalesLake
from depotlake.sources.tables import (
    SCHEMAS,
    read_parquet_or_empty,
    read_table,
    create_small_dataframe,
    stream_table,
)
from depotlake.streaming import announcements, arrival, runs, waits


def _get_lake(spark: SparkSession, args: argparse.Namespace) -> SalesLake:
    return SalesLake(spark, args.root, args.database, args.table)


def _get_registered_lake(spark: SparkSession, args: argparse.Namespace) -> SalesLake:
    """Return the lake, registering its table if needed. Without a metastore, each session's catalog starts empty."""
    lake = _get_lake(spark, args)
    if not spark.catalog.tableExists(lake.catalog.name):
        lake.register(lake.files())
    return lake


def _get_csv_format(args: argparse.Namespace) -> CsvFormat:
    return CsvFormat(args.separator, args.date_formats, args.detect)


def _read_raw_lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.schema(SCHEMAS["raw_order_lines"]).parquet(args.lines)


def _get_failed_files(result: LoadReport) -> DataFrame | None:
    print(
        f"Added {result.dated_rows} dated rows in {len(result.months)} months and {result.undated_rows} undated rows"
    )
    return None if result.failed_files.isEmpty() else result.failed_files


def load(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Clean CSV files, append them to the lake and list any that failed."""
    lake = _get_lake(spark, args)
    return _get_failed_files(
        load_files(
            lake,
            args.paths,
            _get_csv_format(args),
            args.name,
            args.replace,
            args.ignore,
        )
    )


def retry(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Retry rejected, unreadable or missing files and list any that still fail."""
    return _get_failed_files(
        retry_failed_files(_get_lake(spark, args), _get_csv_format(args))
    )


def dialects(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show each CSV file's delimiter, date order and decimal separator without loading it."""
    return ingest_files(
        list_files(spark, args.paths), CsvFormat(detect=True)
    ).dialects()


def files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show each source file's load status and its current totals in the lake."""
    return compute_file_totals(_get_lake(spark, args)).drop("clashing_names")


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Watch a landing directory and load each new file exactly once."""
    options = args.checkpoint, args.interval, _get_csv_format(args), args.ignore
    arrival.ingest_on_arrival(
        _get_lake(spark, args), args.landing, *options
    ).awaitTermination()


def listen(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the files referenced by upload notifications, replacing earlier versions, and list any not loaded."""
    prefix = (
        args.store
        if args.store.endswith("://")
        else f"{storage.qualify_path(spark, args.store)}/"
    )

    def get_pending_uploads() -> DataFrame:
        uploads_path, waits_path = args.wait_for
        waits_df = waits.waits_table(spark, waits_path).read()
        return find_pending_uploads(
            read_parquet_or_empty(spark, uploads_path, SCHEMAS["uploads"]), waits_df
        )

    store = announcements.LandingStore(
        lambda object_uri: overlay(object_uri, lit(prefix), 1, len(STORE_SCHEME)),
        get_pending_uploads if args.wait_for else None,
        _get_csv_format(args),
    )
    lake = _get_lake(spark, args)
    messages_df = stream_table(spark, args.messages, "upload_notifications")
    announcements.load_waiting_objects(lake, store)
    announcements.ingest_on_notification(
        lake, messages_df, args.checkpoint, args.interval, store
    ).awaitTermination()
    return announcements.read_notified_objects(lake).filter("outcome <> 'loaded'")


def dispatch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write a load request for each file referenced by upload notifications and return a response per message."""
    messages_df = spark.read.schema(SCHEMAS["upload_notifications"]).parquet(
        args.messages
    )
    if args.quarantine:
        quarantine_notifications(messages_df, args.quarantine)
    return dispatch_notifications(messages_df, args.requests, args.root)


def resume(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """After an outage, backfill archived uploads whose load never started or did not succeed."""
    input_dfs = [
        read_table(spark, args.data_dir, name)
        for name in ("uploads", "load_runs", "upload_lines")
    ]
    return uploads.resume_unloaded_uploads(
        _get_lake(spark, args), *input_dfs, _get_csv_format(args)
    )


def append(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean deliveries of raw order lines and append them to the lake."""
    change = deliveries.append_sales(
        _get_lake(spark, args),
        _read_raw_lines(spark, args),
        args.date_formats,
        args.name,
    )
    print(f"Changed {len(change.partitions)} folders")


def upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert deliveries of raw order lines, replacing the existing lines of any resent order."""
    change = deliveries.upsert_resent_orders(
        _get_lake(spark, args), _read_raw_lines(spark, args), args.date_formats
    )
    print(f"Changed {len(change.partitions)} folders")


def withdraw(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Remove the given deliveries from the lake and quarantine their rows."""
    ids_df = create_small_dataframe(
        spark, [(delivery_id,) for delivery_id in args.deliveries], "delivery_id bigint"
    )
    return deliveries.withdraw_deliveries(_get_lake(spark, args), ids_df, args.force)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates a live table from Parquet source directories."""
    job, table_names = STREAMS[args.stream]
    if len(args.inboxes) != len(table_names):
        raise SystemExit(
            f"{args.stream} follows one folder for each of: {', '.join(table_names)}"
        )
    input_dfs = [
        stream_table(spark, path, table_name)
        for path, table_name in zip(args.inboxes, table_names)
    ]
    options = {
        name: value
        for name in STREAM_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    if unsupported_options := options.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(
            f"{args.stream} has no option --{unsupported_options.pop().replace('_', '-')}"
        )
    job(
        *input_dfs, args.into, args.checkpoint, args.interval, **options
    ).awaitTermination()


def reconcile_matches(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Backfill late-arriving data into the upload_run_match table and list it. The stream must be stopped."""
    input_dfs = read_parquet_or_empty(
        spark, args.uploads, SCHEMAS["uploads"]
    ), read_parquet_or_empty(spark, args.runs, SCHEMAS["load_runs"])
    return runs.reconcile_matches(*input_dfs, args.into)


def sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SQL statement against the lake's table."""
    return _get_registered_lake(spark, args).query(args.statement)


def month(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fetch one month's order lines."""
    return _get_registered_lake(spark, args).scan_month(args.year, args.month)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small files in each monthly partition."""
    print(
        f"Compacted {len(compaction.compact_partitions(_get_lake(spark, args)))} months"
    )


def repair_catalog(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Sync the catalog with the partition directories in storage."""
    return repair.repair_catalog(_get_lake(spark, args))


def migrate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Migrate a legacy table that has zero-padded month partitions or a nested directory of undated rows."""
    return migrate_legacy_lake(_get_lake(spark, args))


def export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export the whole lake as monthly CSV files and compare CSV and Parquet sizes."""
    return export_sales_csv(_get_lake(spark, args), args.folder)


def remove_doubles(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Quarantine duplicate rows appended by a later load."""
    return repair.remove_duplicate_loads(_get_lake(spark, args))


def recover_undated(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move undated rows to their monthly partition if a unique date can be parsed, or else imputed from their order."""
    lake = _get_lake(spark, args)
    partitions = {
        *repair.recover_undated_rows(lake).partitions,
        *repair.impute_dates_from_orders(lake).partitions,
    }
    print(f"Changed {len(partitions)} folders")


def correct_prices(spark: SparkSession, args: argparse.Namespace) -> None:
    """Correct stored prices and totals that were inflated 100x by a dropped decimal comma."""
    print(
        f"Changed {len(repair.correct_hundredfold_prices(_get_lake(spark, args)).partitions)} folders"
    )


def unify_labels(spark: SparkSession, args: argparse.Namespace) -> None:
    """Normalize product, category, region and customer type labels to a canonical spelling."""
    print(
        f"Changed {len(repair.normalize_labels(_get_lake(spark, args)).partitions)} folders"
    )


def refresh_summary(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refresh the monthly summary for the given months, or for all changed months by default."""
    return (
        summary.refresh_monthly_summary(_get_lake(spark, args), args.months)
        .read()
        .drop("fingerprint")
    )


def report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a report, data quality check or model on the lake."""
    report_fn = REPORTS[args.report]
    lake = _get_registered_lake(spark, args) if args.publish else _get_lake(spark, args)
    result_df = (
        report_fn(lake.read(), args.as_of)
        if report_fn in DATED_REPORTS
        else report_fn(lake.read())
    )
    return lake.publish(args.report, result_df) if args.publish else result_df


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run an end-to-end plan on a directory of input tables."""
    return PLANS[args.plan](spark, args.data_dir)
