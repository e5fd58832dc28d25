"""The dashboard's monthly summary table, refreshed incrementally by partition."""

import hashlib
import posixpath
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from depotlake.functions.money import revenue
from depotlake.schema import PARTITION_KEYS
from depotlake.session import estimate_task_count
from depotlake.sources.lake import SalesLake
from depotlake.sources.partitioned import (
    NULL_KEY_PARTITION,
    Partition,
    PartitionedTable,
)
from depotlake.sources.tables import create_small_dataframe

SUMMARY_FOLDER = "monthly_summary"
SUMMARY_SCHEMA = """
    year int, month int, region string, category string, lines bigint, customers bigint, revenue double,
    fingerprint string"""


def summary_table(lake: SalesLake) -> PartitionedTable:
    """Return the lake's side table of line counts, distinct customers and revenue per month, region and category.

    ``fingerprint`` identifies the files that the month partition contained when it was aggregated.
    """
    return PartitionedTable(
        lake.spark, lake.side_folder(SUMMARY_FOLDER), SUMMARY_SCHEMA, PARTITION_KEYS
    )


def _compute_partition_fingerprints(
    lake: SalesLake, months: Collection[Partition] | None = None
) -> dict[Partition, str]:
    """Hash each month partition's file names. Files are immutable, so the hash changes whenever the rows do."""
    return {
        month: hashlib.sha256(
            "/".join(map(posixpath.basename, files)).encode()
        ).hexdigest()
        for month, files in lake.files(months).items()
        if month != NULL_KEY_PARTITION
    }


def find_stale_months(lake: SalesLake) -> set[Partition]:
    """Return the months changed by a load, merge or repair since their last refresh, without reading sales rows."""
    rows = (
        summary_table(lake)
        .read()
        .select(*PARTITION_KEYS, "fingerprint")
        .distinct()
        .collect()
    )
    stored_fingerprints = {
        ((year, month), fingerprint) for year, month, fingerprint in rows
    }
    return {
        month
        for month, _ in stored_fingerprints
        ^ _compute_partition_fingerprints(lake).items()
    }


def _aggregate_summary(sales_df: DataFrame) -> DataFrame:
    """Aggregate stored sales lines into the summary metrics.

    Counting distinct customers keeps every (group, customer) pair in memory, so rows are first repartitioned by
    that pair. The partition count scales with the row count and is explicit so that a write cannot coalesce it.
    """
    group_keys = [*PARTITION_KEYS, "region", "category"]
    num_partitions = estimate_task_count(
        sales_df, sales_df.sparkSession.sparkContext.defaultParallelism
    )
    return (
        sales_df.repartition(num_partitions, *group_keys, "customer_id")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("lines"),
            count_distinct("customer_id").alias("customers"),
            revenue(),
        )
    )


def refresh_monthly_summary(
    lake: SalesLake, months: Collection[Partition] | None = None
) -> PartitionedTable:
    """Recompute the summary for the given months (default: the stale ones), leaving other partitions untouched.

    Distinct customer counts are not additive, so each affected month is recomputed in full from its partition.
    If a refresh is missed or interrupted, the next one catches up.
    """
    summary = summary_table(lake)
    lake.recover()
    summary.recover()
    months = find_stale_months(lake) if months is None else set(months)
    if not months:
        return summary
    fingerprints = [
        (*month, fingerprint)
        for month, fingerprint in _compute_partition_fingerprints(lake, months).items()
    ]
    metrics = _aggregate_summary(lake.read_keyed().filter(lake.within(months))).join(
        create_small_dataframe(
            lake.spark, fingerprints, "year int, month int, fingerprint string"
        ),
        list(PARTITION_KEYS),
    )
    summary.rewrite(
        [file for files in summary.files(months).values() for file in files], metrics
    )
    return summary
