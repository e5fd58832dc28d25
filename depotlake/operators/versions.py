"""Resolve object versions in the landing store. Versions are ordered by upload time, then by upload ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from depotlake.functions.objects import is_folder, object_uri
from depotlake.operators.ordered import as_of_join

OBJECT_KEY_COLUMNS = ("bucket_name", "object_key")
VERSION_COLUMNS = ("uploaded_at", "upload_id")


def get_uploaded_files(uploads_df: DataFrame) -> DataFrame:
    """Filter out folder markers and add each upload's ``object_uri``."""
    files_df = uploads_df.filter(~is_folder(col("object_key")))
    return files_df.withColumn(
        "object_uri", object_uri(col("bucket_name"), col("object_key"))
    )


def get_latest_versions(uploads_df: DataFrame) -> DataFrame:
    """Return the latest version of each object."""
    return (
        uploads_df.groupBy(*OBJECT_KEY_COLUMNS)
        .agg(F.max(struct(*VERSION_COLUMNS)).alias("newest"))
        .select(*OBJECT_KEY_COLUMNS, "newest.*")
    )


def with_version_as_of(
    requests_df: DataFrame, uploads_df: DataFrame, timestamp_col: str
) -> DataFrame:
    """Add the ``upload_id`` of each request's ``object_uri`` as of ``timestamp_col``, or null if none existed yet."""
    versions_df = get_uploaded_files(uploads_df).select(
        "object_uri", col("uploaded_at").alias(timestamp_col), "upload_id"
    )
    return as_of_join(requests_df, versions_df, ["object_uri"], timestamp_col)
