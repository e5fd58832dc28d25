"""Data quality checks over the input tables."""

from pyspark.sql import DataFrame, SparkSession

from depotlake.jobs.uploads import load_notified_uploads
from depotlake.plans.lakes import create_empty_lake
from depotlake.quality import (
    amounts,
    attributes,
    dates,
    deliveries,
    files,
    products,
    rows,
    runs,
    uploads,
)
from depotlake.sources.tables import read_table, save_table
from depotlake.sources.workspace import unique_shared_path


def _read_upload_archive(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the ``uploads`` and ``upload_lines`` tables."""
    return read_table(spark, data_dir, "uploads"), read_table(
        spark, data_dir, "upload_lines"
    )


def malformed_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the CSV records that a load would pad, truncate or incorrectly treat as data."""
    malformed_df = files.malformed_csv_records(
        read_table(spark, data_dir, "upload_lines")
    )
    return save_table(malformed_df, unique_shared_path(spark, "malformed"))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift between consecutive uploads from the same sender."""
    return files.header_drift(*_read_upload_archive(spark, data_dir))


def duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads that duplicate an earlier upload's content and would double-count sales."""
    return files.duplicate_uploads(*_read_upload_archive(spark, data_dir))


def partly_repeated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads in which at least half the records appeared in earlier uploads, even if the file itself is new."""
    return uploads.partly_repeated_uploads(*_read_upload_archive(spark, data_dir))


def diff_reuploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unchanged, added and removed records in each new version of a file."""
    return uploads.diff_reuploaded_files(*_read_upload_archive(spark, data_dir))


def sender_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually long gaps in each sender's upload activity."""
    return uploads.sender_silences(read_table(spark, data_dir, "uploads"))


def reconcile_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploads referenced by notifications, then reconcile each upload's record count with the lake."""
    lake = create_empty_lake(spark)
    uploads_df, lines_df = _read_upload_archive(spark, data_dir)
    load_notified_uploads(
        lake, read_table(spark, data_dir, "upload_notifications"), uploads_df, lines_df
    )
    return uploads.reconcile_uploads(lines_df, lake.read())


def detect_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw line's date, using month-first order if its delivery uses that format."""
    return dates.detect_date_order(read_table(spark, data_dir, "raw_order_lines"))


def detect_decimal_commas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw line's amounts, using a decimal comma if its delivery uses that format."""
    return amounts.detect_decimal_commas(read_table(spark, data_dir, "raw_order_lines"))


def cleaning_loss_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values parsed, reinterpreted and lost during cleaning, per delivery and field."""
    return deliveries.cleaning_loss_profile(
        read_table(spark, data_dir, "raw_order_lines")
    )


def overlapping_delivery_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group deliveries into connected components linked by shared orders."""
    return deliveries.overlapping_delivery_groups(
        read_table(spark, data_dir, "raw_order_lines")
    )


def resent_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line count and revenue changes between consecutive deliveries of an order."""
    return deliveries.resent_order_changes(
        read_table(spark, data_dir, "raw_order_lines")
    )


def total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored order lines whose total is inconsistent with their price, quantity and discount."""
    return rows.total_mismatches(read_table(spark, data_dir, "sales_history"))


def conflicting_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose lines have conflicting order-level attributes."""
    return rows.conflicting_orders(read_table(spark, data_dir, "sales_history"))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion lag and late-arriving lines and revenue per order month."""
    return rows.late_arrivals(read_table(spark, data_dir, "sales_history"))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how loads in later months restated each month's revenue."""
    return rows.revenue_restatements(read_table(spark, data_dir, "sales_history"))


def partition_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute column statistics for each monthly partition."""
    return rows.partition_column_stats(read_table(spark, data_dir, "sales_history"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines whose unit price is an outlier relative to the product's median."""
    return rows.price_outliers(read_table(spark, data_dir, "sales_history"))


def customer_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an SCD Type 2 table with validity periods for customer type and region."""
    history_df = attributes.customer_attribute_history(
        read_table(spark, data_dir, "sales_history")
    )
    return create_empty_lake(spark).publish("customer_attribute_history", history_df)


def fill_missing_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with missing attributes, imputed from other lines where possible."""
    return attributes.fill_missing_attributes(
        read_table(spark, data_dir, "sales_history")
    )


def unify_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each product name variant to its canonical name."""
    return products.unify_product_names(read_table(spark, data_dir, "sales_history"))


def load_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize load run outcomes, durations and concurrency per day."""
    return runs.load_run_health(read_table(spark, data_dir, "load_runs"))


def trace_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingestion stage that each uploaded file reached."""
    input_dfs = [
        read_table(spark, data_dir, table_name)
        for table_name in ("uploads", "upload_notifications", "load_runs")
    ]
    return runs.trace_uploads(*input_dfs)


def premature_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find load runs that started before their upload was confirmed complete."""
    return runs.premature_loads(
        read_table(spark, data_dir, "load_runs"),
        read_table(spark, data_dir, "size_readings"),
    )


def needless_load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find notification records that trigger a duplicate load or a load of a deleted, empty or non-CSV file."""
    return runs.needless_load_requests(
        read_table(spark, data_dir, "upload_notifications")
    )
