"""Route rows to output partitions."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, format_string, lit

from depotlake.schema import PARTITION_KEYS


def has_partition_keys(partition_keys: Sequence[str] = PARTITION_KEYS) -> Column:
    """Check that all partition keys are non-null. A sales row with both year and month is "dated"."""
    return reduce(and_, [col(key).isNotNull() for key in partition_keys])


def filter_dated(
    df: DataFrame, partition_keys: Sequence[str] = PARTITION_KEYS
) -> DataFrame:
    """Return the rows that have all partition keys and can be written to the table."""
    return df.filter(has_partition_keys(partition_keys))


def filter_undated(
    df: DataFrame, partition_keys: Sequence[str] = PARTITION_KEYS
) -> DataFrame:
    """Return the rows with a null partition key, the exact complement of ``filter_dated``."""
    return df.filter(~has_partition_keys(partition_keys))


def route_counts(partition_keys: Sequence[str] = PARTITION_KEYS) -> list[Column]:
    """Return aggregates that count ``dated_rows`` and ``undated_rows`` in one pass."""
    is_dated = has_partition_keys(partition_keys)
    return [
        count_if(is_dated).alias("dated_rows"),
        count_if(~is_dated).alias("undated_rows"),
    ]


def has_undated(partition_keys: Sequence[str] = PARTITION_KEYS) -> Column:
    """Return an aggregate that checks whether any row has a null partition key."""
    return (count_if(~has_partition_keys(partition_keys)) > 0).alias("has_undated")


def distinct_partitions(
    df: DataFrame, partition_keys: Sequence[str] = PARTITION_KEYS
) -> DataFrame:
    """Return the distinct partitions that the rows would be written to."""
    return filter_dated(df.select(*partition_keys).distinct(), partition_keys)


def month_partition_path(base_path: str) -> Column:
    """Build a row's year/month partition path under ``base_path``, with a trailing slash and no zero padding."""
    return format_string(
        "%s/year=%s/month=%s/", lit(base_path.rstrip("/")), "year", "month"
    )


def partition_manifest(
    df: DataFrame, base_path: str, by: Sequence[str] = ()
) -> DataFrame:
    """List the monthly sales partitions per ``by`` group, with their path, row count and date range."""
    partition_stats_df = df.groupBy(*by, *PARTITION_KEYS).agg(
        count("*").alias("lines"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )
    return filter_dated(partition_stats_df).withColumn(
        "location_path", month_partition_path(base_path)
    )


def cluster_by_partition(
    df: DataFrame, partition_keys: Sequence[str] = PARTITION_KEYS
) -> DataFrame:
    """Rebalance rows to write fewer files: small partitions are coalesced and large ones split across tasks."""
    return df.hint("rebalance", *partition_keys)
