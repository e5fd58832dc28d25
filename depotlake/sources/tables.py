"""Input table schemas and readers, and helpers for plain Parquet output."""

import posixpath
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from depotlake.sources import storage

SCHEMAS = {
    "sales_history": """
        order_id string, customer_id string, customer_type string, product string, category string,
        unit_price double, quantity int, discount double, totalprice double, region string,
        order_date date, year int, month int, loaded_at timestamp_ntz""",
    "raw_order_lines": """
        line_id bigint, delivery_id bigint, received_at timestamp_ntz, order_id string,
        customer_id string, customer_type string, product string, category string, unit_price string,
        quantity string, discount string, total_price string, region string, order_date string""",
    "uploads": "upload_id bigint, bucket_name string, object_key string, uploaded_at timestamp_ntz",
    "upload_lines": "upload_id bigint, line_no bigint, line_text string",
    "upload_notifications": "message_id bigint, received_at timestamp_ntz, payload string",
    "size_readings": """
        reading_id bigint, wait_id bigint, object_uri string, observed_at timestamp_ntz, size_bytes bigint""",
    "load_runs": """
        run_id bigint, object_uri string, started_at timestamp_ntz, ended_at timestamp_ntz,
        run_state string""",
    "catalog_partitions": "table_name string, year int, month int, location_path string",
}

# By default, the file stream source ignores files more than a week older than the newest one it has seen.
MAX_FILE_AGE = "36500d"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        storage.join(data_dir, f"{table_name}.parquet")
    )


def stream_table(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    """Stream Parquet files from a directory using the named table's schema."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFileAge", MAX_FILE_AGE)
        .parquet(source_dir)
    )


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so that joins with it are optimized away."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) `{field.name}`"
        for field in fields
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a short list, such as one row per month. Uses Arrow to avoid a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet directory, or return an empty DataFrame if it does not exist."""
    if not storage.exists(spark, path):
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(storage.escape_glob(path))


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet directory and read it back. Fails if the directory already exists."""
    df.write.parquet(path, mode="errorifexists")
    return read_parquet_or_empty(df.sparkSession, path, df.schema)


def save_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new CSV directory with headers and spreadsheet-compatible quoting, preserving whitespace."""
    df.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _exclude_existing_rows(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the rows not in ``existing_df``. Avoids ``exceptAll``, which replicates a row's duplicates in one task."""
    distinct_df = existing_df.distinct().toDF(
        *[f"_stored_{name}" for name in existing_df.columns]
    )
    return df.join(
        distinct_df,
        [col(name).eqNullSafe(col(f"_stored_{name}")) for name in df.columns],
        "left_anti",
    )


def append_rows(df: DataFrame, path: str, skip_stored: bool = False) -> None:
    """Append rows to a Parquet directory in a small number of files.

    With ``skip_stored``, rows that already exist are skipped, making reruns idempotent. Files are staged next
    to the directory, because Spark does not support concurrent appends to the same path.
    """
    spark = df.sparkSession
    path = storage.qualify_path(spark, path)
    exclude_existing = skip_stored and bool(storage.find(spark, path, "part-*"))
    new_df = (
        _exclude_existing_rows(df, read_parquet_or_empty(spark, path, df.schema))
        if exclude_existing
        else df
    )
    with storage.staging_folder(spark, posixpath.dirname(path)) as staging_dir:
        staged_df = save_table(
            new_df.hint("rebalance"), storage.join(staging_dir, "rows")
        )
        files = (
            []
            if exclude_existing and staged_df.isEmpty()
            else storage.find(spark, staging_dir, "rows/part-*")
        )
        storage.move_files(
            spark, {file: storage.rebase_path(path, file) for file in files}
        )


def append_if_not_empty(
    df: DataFrame, path: str, skip_stored: bool = False
) -> DataFrame:
    """Like ``append_rows``, but skip the write if ``df`` is empty, and return the full table."""
    if not df.isEmpty():
        append_rows(df, path, skip_stored)
    return read_parquet_or_empty(df.sparkSession, path, df.schema)
