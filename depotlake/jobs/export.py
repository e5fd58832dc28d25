"""Export the lake as monthly CSV files that round-trip losslessly."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, when

from depotlake.operators.routing import has_partition_keys
from depotlake.schema import PARTITION_KEYS, SALES_COLUMNS, SALES_SCHEMA, UNDATED_FOLDER
from depotlake.session import concurrent_output_writers
from depotlake.sources import storage
from depotlake.sources.lake import SalesLake

# Multiline CSV files are not splittable, so cap each one at about 100 MB.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _period_column() -> Column:
    return (
        when(has_partition_keys(), format_string("%04d-%02d", *PARTITION_KEYS))
        .otherwise(UNDATED_FOLDER)
        .alias("period")
    )


def read_export(spark: SparkSession, export_path: str) -> DataFrame:
    """Read an export with the sales schema. An empty field is null, and ``""`` is an empty string."""
    # By default the reader parses both as null. A nullValue sentinel that never occurs in the data keeps them distinct.
    reader = spark.read.schema(SALES_SCHEMA).options(
        **_CSV_OPTIONS, nullValue=uuid.uuid4().hex
    )
    return reader.csv(
        storage.escape_glob(export_path), multiLine=True, recursiveFileLookup=True
    )


def _aggregate_period_sizes(df: DataFrame, prefix: str) -> DataFrame:
    file_stats = df.groupBy(_period_column(), "file", "file_bytes").count()
    return file_stats.groupBy("period").agg(
        F.sum("count").alias(f"{prefix}_rows"),
        F.sum("file_bytes").alias(f"{prefix}_bytes"),
    )


def export_sales_csv(lake: SalesLake, export_path: str) -> DataFrame:
    """Export the sales columns of all rows to a new folder, partitioned like ``period=2025-05`` and ``period=no_date``.

    The write needs no shuffle or sort. Returns the row and byte counts of the CSV and Parquet files per ``period``.
    """
    source_df = lake.locate()
    writer = source_df.select(*SALES_COLUMNS, _period_column()).write.partitionBy(
        "period"
    )
    with concurrent_output_writers(lake.spark):
        writer.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(export_path)
    metadata_exprs = "_metadata.file_path AS file", "_metadata.file_size AS file_bytes"
    exported_df = read_export(lake.spark, export_path).selectExpr(
        *PARTITION_KEYS, *metadata_exprs
    )
    return _aggregate_period_sizes(source_df, "parquet").join(
        _aggregate_period_sizes(exported_df, "csv"), "period", "full"
    )
