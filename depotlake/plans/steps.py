"""Plans that run each load step in isolation to show its effect on the data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull

from depotlake.functions import dates, numbers, objects
from depotlake.jobs import load
from depotlake.jobs.deliveries import clean_deliveries
from depotlake.operators import cleaning, headers, notifications, routing
from depotlake.operators.records import extract_file_headers
from depotlake.plans.lakes import create_empty_lake, restore_uploads
from depotlake.plans.loading import resolve_headers
from depotlake.schema import PARTITION_KEYS, SALES_COLUMNS
from depotlake.sources.csv_files import list_files
from depotlake.sources.tables import read_table
from depotlake.sources.workspace import materialize


def _select_raw_lines(
    spark: SparkSession, data_dir: str, **values: Column
) -> DataFrame:
    raw_df = read_table(spark, data_dir, "raw_order_lines")
    return raw_df.select(
        "line_id", *[value.alias(name) for name, value in values.items()]
    )


def _read_cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_deliveries(read_table(spark, data_dir, "raw_order_lines")).drop(
        "received_at", *cleaning.UNDATED_METADATA_COLUMNS
    )


def _normalized_discount() -> Column:
    return numbers.normalize_discount(numbers.parse_discount(col("discount")))


def _imputed_total() -> Column:
    total = numbers.parse_amount(col("total_price"))
    price = numbers.parse_amount(col("unit_price"))
    return numbers.impute_total(
        total, price, numbers.parse_quantity(col("quantity")), _normalized_discount()
    )


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the uploads' header fields by raw and normalized name."""
    return (
        resolve_headers(spark, data_dir)
        .groupBy("raw_name", "normal_name")
        .agg(count("*").alias("fields"))
    )


def resolve_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fields of accepted headers by normalized name and target column (null if unmapped)."""
    accepted_df = resolve_headers(spark, data_dir).filter(~col("rejected"))
    return accepted_df.groupBy("normal_name", "target").agg(count("*").alias("fields"))


def default_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines by the supplied year and month for each upload without a date column."""
    lines_df = read_table(spark, data_dir, "upload_lines")
    undated_layouts_df = headers.infer_file_layouts(
        extract_file_headers(lines_df, "upload_id")
    ).filter(isnull("indexes.order_date"))
    cleaned_df = cleaning.clean_files(
        lines_df, materialize(undated_layouts_df), "upload_id"
    )
    return cleaned_df.groupBy("upload_id", *PARTITION_KEYS).agg(
        count("*").alias("lines")
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the sales history to the 13-column sales schema."""
    return cleaning.conform_schema(read_table(spark, data_dir, "sales_history"))


def parse_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw line's unit price and supplied total as numbers."""
    amounts = {
        name: numbers.parse_amount(col(name)) for name in ("unit_price", "total_price")
    }
    return _select_raw_lines(spark, data_dir, **amounts)


def parse_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw line's quantity as an integer."""
    return _select_raw_lines(
        spark, data_dir, quantity=numbers.parse_quantity(col("quantity"))
    )


def parse_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw line's discount as a number, without normalizing it."""
    return _select_raw_lines(
        spark, data_dir, discount=numbers.parse_discount(col("discount"))
    )


def normalize_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each raw line's discount to a fraction."""
    return _select_raw_lines(spark, data_dir, discount=_normalized_discount())


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw line's order date."""
    return _select_raw_lines(
        spark, data_dir, order_date=dates.parse_date(col("order_date"))
    )


def derive_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw line's order date and the partition keys derived from it."""
    return cleaning.derive_year_month(parse_date(spark, data_dir))


def impute_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw line's supplied or imputed total before rounding."""
    return _select_raw_lines(spark, data_dir, totalprice=_imputed_total())


def round_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw line's total, rounded for storage."""
    return _select_raw_lines(
        spark, data_dir, totalprice=numbers.round_total(_imputed_total())
    )


def filter_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned lines routed to the partitioned table."""
    return routing.filter_dated(_read_cleaned_lines(spark, data_dir))


def filter_undated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned lines routed to the undated directory."""
    return routing.filter_undated(_read_cleaned_lines(spark, data_dir))


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dated and undated raw lines."""
    return _read_cleaned_lines(spark, data_dir).agg(*routing.route_counts())


def has_undated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether loading each delivery would write to the undated directory."""
    return (
        _read_cleaned_lines(spark, data_dir)
        .groupBy("delivery_id")
        .agg(routing.has_undated())
    )


def distinct_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct year/month partitions of the raw lines."""
    return routing.distinct_partitions(_read_cleaned_lines(spark, data_dir))


def cluster_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the dated lines by partition key, as is done before a write."""
    return routing.cluster_by_partition(filter_dated(spark, data_dir))


def append_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dated lines to monthly partitions and read them back."""
    lake = create_empty_lake(spark)
    dated_df = filter_dated(spark, data_dir)
    lake.append(dated_df)
    return lake.read_keyed().select(*dated_df.columns)


def append_undated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the undated lines to the undated directory and read them back."""
    lake = create_empty_lake(spark)
    undated_df = filter_undated(spark, data_dir)
    lake.append(undated_df)
    return lake.read_keyless().select(*undated_df.columns)


def ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the uploads as CSV files and clean each using its own header, without writing to the lake."""
    files = list_files(spark, restore_uploads(spark, data_dir))
    return load.ingest_files(files).rows.select(*SALES_COLUMNS)


def explode_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per notification record with its bucket name and URL-encoded object key."""
    records_df = notifications.explode_notifications(
        read_table(spark, data_dir, "upload_notifications")
    )
    return records_df.select("message_id", "record_no", "bucket_name", "encoded_key")


def decode_object_uri(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each notification record with its decoded object URI, which is null if the bucket or key is missing."""
    uri = objects.object_uri(col("bucket_name"), objects.decode_key(col("encoded_key")))
    return explode_notifications(spark, data_dir).withColumn("object_uri", uri)


def summarize_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response for each message without triggering any loads."""
    return notifications.summarize_notifications(
        read_table(spark, data_dir, "upload_notifications")
    )
