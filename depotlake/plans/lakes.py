"""Lake helpers for the plans in this package. Each lake gets its own directory and database."""

import uuid

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, format_string, lit, when

from depotlake.operators.routing import has_partition_keys
from depotlake.schema import PARTITION_KEYS, SALES_COLUMNS
from depotlake.sources import storage
from depotlake.sources.csv_files import write_csv_files
from depotlake.sources.lake import SalesLake
from depotlake.sources.tables import read_table
from depotlake.sources.workspace import unique_shared_path


def create_empty_lake(spark: SparkSession) -> SalesLake:
    lake = SalesLake(
        spark, unique_shared_path(spark, "lake"), database=f"lake_{uuid.uuid4().hex}"
    )
    lake.catalog.create()
    return lake


def create_history_lake(spark: SparkSession, data_dir: str) -> SalesLake:
    """Create a lake, register it in the catalog and load ``sales_history`` into it."""
    lake = create_empty_lake(spark)
    lake.append(read_table(spark, data_dir, "sales_history"))
    return lake


def create_landing_dir(spark: SparkSession) -> str:
    landing_dir = storage.qualify_path(spark, unique_shared_path(spark, "landing"))
    storage.create_directory(spark, landing_dir)
    return landing_dir


def restore_uploads(spark: SparkSession, data_dir: str) -> str:
    """Write each upload in ``upload_lines`` as ``<upload_id>.csv`` to a new landing directory and return its path."""
    landing_dir = create_landing_dir(spark)
    lines = read_table(spark, data_dir, "upload_lines")
    path = format_string("%s/%d.csv", lit(landing_dir), "upload_id")
    write_csv_files(
        lines, lines.select("upload_id").distinct().withColumn("path", path)
    )
    return landing_dir


def read_routed_rows(lake: SalesLake) -> DataFrame:
    """Read all sales rows tagged by ``route``: ``dated`` from the catalog table, ``undated`` from their directory."""
    dated_df = lake.catalog.read().select(lit("dated").alias("route"), *SALES_COLUMNS)
    return dated_df.union(lake.read_keyless().select(lit("undated"), *SALES_COLUMNS))


def group_by_partition(df: DataFrame) -> GroupedData:
    """Group sales rows by year and month, with both keys null for undated rows."""
    return df.groupBy(
        *[when(has_partition_keys(), col(key)).alias(key) for key in PARTITION_KEYS]
    )
