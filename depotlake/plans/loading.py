"""Ingestion plans that load uploads and deliveries into a table queryable with SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, format_string, lit, struct

from depotlake.functions.money import revenue, units
from depotlake.jobs import deliveries, dispatch, load, uploads
from depotlake.operators import (
    cleaning,
    headers,
    notifications,
    records,
    routing,
    settling,
)
from depotlake.operators.joins import lookup_join
from depotlake.operators.versions import VERSION_COLUMNS, get_uploaded_files
from depotlake.plans.lakes import (
    group_by_partition,
    create_empty_lake,
    create_landing_dir,
    create_history_lake,
    restore_uploads,
    read_routed_rows,
)
from depotlake.schema import (
    PARTITION_KEYS,
    SALES_COLUMNS,
    TABLE_FOLDER,
    TABLE_NAME,
    CsvFormat,
)
from depotlake.sources import storage
from depotlake.sources.csv_files import stored_name, write_csv_files
from depotlake.sources.tables import read_table
from depotlake.sources.workspace import materialize, unique_shared_path
from depotlake.streaming import announcements, arrival
from depotlake.streaming.replay import split_into_batches, replay

REVENUE_BY_CATEGORY = f"""
    SELECT year, month, category,
           count(*) AS lines,
           coalesce(sum(quantity), 0) AS units,
           CAST(coalesce(sum(CAST(IF(abs(totalprice) < 1e12, totalprice, NULL) AS DECIMAL(15, 2))), 0)
                AS DOUBLE) AS revenue
    FROM {TABLE_NAME}
    GROUP BY year, month, category
"""


def load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the uploads as CSV files, load them into an empty lake and read every row back."""
    lake = create_empty_lake(spark)
    load.load_sales(
        spark, [restore_uploads(spark, data_dir)], lake.root, lake.database, lake.table
    )
    return read_routed_rows(lake)


def ingest_on_arrival(spark: SparkSession, data_dir: str, waves: int = 2) -> DataFrame:
    """Land uploads under their object keys in batches, restart ingestion for each batch and return monthly totals."""
    lake = create_empty_lake(spark)
    landing_dir = create_landing_dir(spark)
    checkpoint_dir = unique_shared_path(spark, "progress")
    path = format_string(
        "%s/%s.%d.csv", lit(landing_dir), stored_name(col("object_uri")), "upload_id"
    )
    files = get_uploaded_files(read_table(spark, data_dir, "uploads")).withColumn(
        "path", path
    )
    get_batch_index = split_into_batches(files, "uploaded_at", waves)
    for batch in range(waves):
        write_csv_files(
            read_table(spark, data_dir, "upload_lines"),
            files.filter(get_batch_index("uploaded_at") == batch),
        )
        arrival.ingest_on_arrival(lake, landing_dir, checkpoint_dir).awaitTermination()
    return group_by_partition(read_routed_rows(lake)).agg(
        count("*").alias("lines"),
        count_distinct("order_id").alias("orders"),
        units(),
        revenue(),
    )


def ingest_on_notification(
    spark: SparkSession, data_dir: str, waves: int = 2
) -> DataFrame:
    """Land each object's latest upload, stream the notifications and report the outcome per notified object."""
    lake = create_empty_lake(spark)
    landing_dir = create_landing_dir(spark)
    checkpoint_dir = unique_shared_path(spark, "progress")
    versions = read_table(spark, data_dir, "uploads")
    wait_states = settling.resolve_wait_states(
        read_table(spark, data_dir, "size_readings")
    )
    pending_uploads = materialize(settling.find_pending_uploads(versions, wait_states))
    store = announcements.LandingStore(
        locate=lambda object_uri: format_string(
            "%s/%s.csv", lit(landing_dir), stored_name(object_uri)
        ),
        unfinished=lambda: pending_uploads,
    )
    latest_upload_id = F.max(struct(*VERSION_COLUMNS))["upload_id"].alias("upload_id")
    latest_uploads = (
        get_uploaded_files(versions).groupBy("object_uri").agg(latest_upload_id)
    )
    files = latest_uploads.withColumn("path", store.locate(col("object_uri")))
    write_csv_files(read_table(spark, data_dir, "upload_lines"), files)
    replay(
        {"upload_notifications": read_table(spark, data_dir, "upload_notifications")},
        unique_shared_path(spark, "inbox"),
        lambda messages: announcements.ingest_on_notification(
            lake, messages, checkpoint_dir, store=store
        ),
        waves,
        split_into_batches(versions, "uploaded_at", waves),
    )
    report = announcements.read_notified_objects(lake).join(
        latest_uploads, "object_uri", "left"
    )
    return report.select(
        "object_uri",
        "announcements",
        "upload_id",
        "outcome",
        "error_text",
        "dated_rows",
        "undated_rows",
        "revenue",
    )


def load_notified_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the file referenced by each ``started`` notification record and report what each load added."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("upload_notifications", "uploads", "upload_lines")
    ]
    return uploads.load_notified_uploads(create_empty_lake(spark), *tables)


def resume_unloaded_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the uploads whose load never started or did not succeed."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("uploads", "load_runs", "upload_lines")
    ]
    return uploads.resume_unloaded_uploads(create_empty_lake(spark), *tables)


def append_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the raw order lines to a lake containing the sales history and count rows per month before and after."""
    lake = create_empty_lake(spark)
    changes = {
        "rows_before": lake.append(read_table(spark, data_dir, "sales_history")),
        "rows_added": deliveries.append_sales(
            lake, read_table(spark, data_dir, "raw_order_lines")
        ),
    }
    monthly_totals = group_by_partition(read_routed_rows(lake)).agg(
        count("*").alias("rows_after"), revenue()
    )
    for name, change in changes.items():
        row_counts = group_by_partition(lake.read(change.added)).agg(
            count("*").alias(name)
        )
        monthly_totals = lookup_join(monthly_totals, row_counts, PARTITION_KEYS, "left")
    return monthly_totals.select(
        *PARTITION_KEYS, *changes, "rows_after", "revenue"
    ).fillna(0, list(changes))


def scan_month(
    spark: SparkSession, data_dir: str, year: int = 2025, month: int = 5
) -> DataFrame:
    """Write and register the sales history, then read one month's partition without scanning the others."""
    return create_history_lake(spark, data_dir).scan_month(year, month)


def query_sales(
    spark: SparkSession, data_dir: str, sql: str = REVENUE_BY_CATEGORY
) -> DataFrame:
    """Write and register the sales history, then run a SQL query against it."""
    return create_history_lake(spark, data_dir).query(sql)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the uploads' headers and records into untyped fields."""
    return records.csv_scan(read_table(spark, data_dir, "upload_lines"), "upload_id")


def resolve_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each upload's header fields to their target sales columns."""
    file_headers = records.extract_file_headers(
        read_table(spark, data_dir, "upload_lines"), "upload_id"
    )
    return headers.resolve_headers(
        headers.infer_file_layouts(file_headers), "upload_id"
    )


def clean_semicolon_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the rows of semicolon-delimited uploads, which a standard load would parse as all nulls."""
    lines = read_table(spark, data_dir, "upload_lines")
    layouts = headers.infer_file_layouts(
        records.extract_file_headers(lines, "upload_id"),
        headers.detect_separator([",", ";"]),
    )
    semicolon_layouts = materialize(layouts).filter(col("separator") == ";")
    return cleaning.clean_files(lines, semicolon_layouts, "upload_id").select(
        "upload_id", *SALES_COLUMNS
    )


def detect_file_dialects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each upload's CSV dialect: delimiter, date order and decimal separator."""
    return load.detect_dialects(
        read_table(spark, data_dir, "upload_lines"), "upload_id"
    )


def load_mixed_dialects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each upload with its detected delimiter, date order and decimal separator, then read the lake back."""
    lake = create_empty_lake(spark)
    lines = read_table(spark, data_dir, "upload_lines")
    lake.append(load.parse_lines(lines, "upload_id", CsvFormat(detect=True)).rows)
    return lake.read().select("upload_id", *SALES_COLUMNS)


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw order lines and cast them to the 13 typed sales columns."""
    return cleaning.clean_sales(
        read_table(spark, data_dir, "raw_order_lines"), keep=["line_id"]
    )


def screen_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivery's dated and undated lines, and quarantine deliveries that are mostly undated."""
    return deliveries.screen_deliveries(
        read_table(spark, data_dir, "raw_order_lines"),
        unique_shared_path(spark, "held"),
    )


def quarantine_undated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines with a missing or unparseable date, recording the raw date string and the reason."""
    raw_df = read_table(spark, data_dir, "raw_order_lines")
    quarantined_df = deliveries.quarantine_undated(
        raw_df, unique_shared_path(spark, "undated")
    )
    return quarantined_df.select(
        "line_id",
        "delivery_id",
        "order_id",
        "totalprice",
        *cleaning.UNDATED_METADATA_COLUMNS,
    )


def partition_manifest(
    spark: SparkSession, data_dir: str, root: str = TABLE_FOLDER
) -> DataFrame:
    """List the monthly partitions that each delivery writes to."""
    cleaned_df = deliveries.clean_deliveries(
        read_table(spark, data_dir, "raw_order_lines")
    )
    return routing.partition_manifest(cleaned_df, root, by=["delivery_id"])


def classify_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each notification record with its status and decoded object location."""
    messages = read_table(spark, data_dir, "upload_notifications")
    return notifications.classify_notifications(messages).drop(
        "received_at", "fault", *notifications.EVENT_DETAIL_FIELDS
    )


def dispatch_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a load request for each notified file and return one response per message."""
    messages = read_table(spark, data_dir, "upload_notifications")
    root = unique_shared_path(spark, "lake")
    return dispatch.dispatch_notifications(
        messages, storage.join(root, "load_requests"), root
    )


def quarantine_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages and records that the handler cannot process, recording the reason and payload."""
    messages = read_table(spark, data_dir, "upload_notifications")
    return dispatch.quarantine_notifications(
        messages, unique_shared_path(spark, "unusable")
    )


def settled_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and when each polled upload completed."""
    return settling.settled_objects(read_table(spark, data_dir, "size_readings"))
