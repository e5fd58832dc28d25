"""Streaming jobs that maintain tables from raw order lines. Late-arriving lines are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lit,
    pmod,
    struct,
    xxhash64,
    year,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from depotlake.functions.money import cents, revenue, to_amount
from depotlake.operators.cleaning import clean_sales
from depotlake.operators.joins import lookup_join
from depotlake.sources import storage
from depotlake.sources.partitioned import PartitionedTable
from depotlake.sources.workspace import cached
from depotlake.streaming.runner import start_batch_sink, upsert_changes

# A line that is received more than this many days after its order date counts as late.
LATE_AFTER_DAYS = 7

_DAILY_REVENUE_SCHEMA = """
    order_date date, region string, lines bigint, late_lines bigint, revenue double, order_year int"""
_ORDER_VERSIONS_SCHEMA = """
    order_id string, delivery_id bigint, versions bigint, lines bigint, order_date date, revenue double,
    received_at timestamp_ntz, cents decimal(38,0), outdated boolean, bucket_count int, bucket int"""


def daily_revenue_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the daily revenue table, partitioned by order year. Null order dates are stored under year 0."""
    return PartitionedTable(spark, path, _DAILY_REVENUE_SCHEMA, ["order_year"])


def stream_daily_revenue(
    raw: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Upsert line counts, late line counts and revenue per order date and region into ``daily_revenue_table``.

    Lines without an order date are grouped under a null date. Spark keeps running totals per date and region
    in state and emits only those that changed.
    """
    table = daily_revenue_table(raw.sparkSession, path)
    is_late = datediff(col("received_at").cast("date"), "order_date") > LATE_AFTER_DAYS
    daily_totals = (
        clean_sales(raw, keep=["received_at"])
        .groupBy("order_date", "region")
        .agg(
            count("*").alias("lines"), count_if(is_late).alias("late_lines"), revenue()
        )
        .withColumn("order_year", zeroifnull(year("order_date")))
    )
    return upsert_changes(
        daily_totals,
        table,
        ["order_date", "region"],
        checkpoint,
        interval,
        state_partitions,
    )


def order_versions_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the versions table, with one row per order and delivery, partitioned by the order's hash ``bucket``."""
    return PartitionedTable(
        spark, path, _ORDER_VERSIONS_SCHEMA, ["bucket_count", "bucket"]
    )


def current_orders(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of each order from ``order_versions_table``."""
    current_versions = order_versions_table(spark, path).read().filter(~col("outdated"))
    return current_versions.select(
        "order_id", "delivery_id", "versions", "lines", "order_date", "revenue"
    )


def _aggregate_by_delivery(df: DataFrame) -> DataFrame:
    """Aggregate order lines, or partial aggregates of them, by order and delivery."""
    return df.groupBy("order_id", "delivery_id").agg(
        F.max("received_at").alias("received_at"),
        F.sum("lines").alias("lines"),
        F.min("order_date").alias("order_date"),
        zeroifnull(F.sum(col("cents").cast("decimal(38,0)"))).alias("cents"),
    )


def _flag_outdated_versions(versions: DataFrame) -> DataFrame:
    """Count each order's deliveries and mark all but its latest as outdated."""
    order_stats = versions.groupBy("order_id").agg(
        F.max(struct("received_at", "delivery_id")).alias("latest"),
        count("*").alias("versions"),
    )
    return lookup_join(versions, order_stats, ["order_id"]).select(
        *versions.columns,
        "versions",
        to_amount(col("cents")).alias("revenue"),
        (col("delivery_id") != col("latest.delivery_id")).alias("outdated"),
    )


def stream_current_orders(
    raw: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = None,
    buckets: int = 16,
) -> StreamingQuery:
    """Maintain one current row per order, from its latest delivery, for ``current_orders``.

    An order can be redelivered at any time, so its state could never be evicted from a state store. The table
    holds the state instead: each micro-batch is aggregated by order and delivery and merged with the existing
    rows for those orders, reading only their buckets. ``buckets`` is fixed for the lifetime of the table; allow
    one bucket for every few million orders expected.
    """
    table = order_versions_table(raw.sparkSession, path)
    expected_dir = storage.join(table.path, f"bucket_count={buckets}")
    if conflicting_dirs := set(
        storage.find(raw.sparkSession, table.path, "bucket_count=*")
    ) - {expected_dir}:
        raise ValueError(
            f"The table was begun with another number of buckets than {buckets}: {conflicting_dirs.pop()}"
        )
    partition_columns = {
        "bucket_count": lit(buckets),
        "bucket": pmod(xxhash64("order_id"), lit(buckets)).cast("int"),
    }

    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        batch_totals = _aggregate_by_delivery(batch_df)

        def merge_totals(existing: DataFrame) -> DataFrame:
            return _flag_outdated_versions(
                _aggregate_by_delivery(
                    batch_totals.union(existing.select(*batch_totals.columns))
                )
            ).withColumns(partition_columns)

        with cached(batch_totals):
            table.merge(
                batch_totals.withColumns(partition_columns),
                ["order_id", "bucket"],
                merge_totals,
                batch_name,
            )

    lines = clean_sales(
        raw.dropna(subset="order_id"), keep=["delivery_id", "received_at"]
    ).select(
        "order_id",
        "delivery_id",
        "received_at",
        lit(1).alias("lines"),
        "order_date",
        cents(col("totalprice")).alias("cents"),
    )
    return start_batch_sink(lines, table, upsert_batch, checkpoint, interval)
