"""Compact the small files created by appends into fewer, larger files."""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, pmod, xxhash64

from depotlake.operators.routing import filter_dated
from depotlake.schema import PARTITION_KEYS
from depotlake.sources.catalog import YearMonth
from depotlake.sources.lake import SalesLake
from depotlake.sources.partitioned import POSITION_COLUMNS, collect_file_sizes
from depotlake.sources.tables import create_small_dataframe
from depotlake.sources.workspace import materialize

# Default row limit per compacted file. The caller or ``spark.sql.files.maxRecordsPerFile`` can override it.
MAX_ROWS_PER_FILE = 1_000_000


def count_files_per_month(lake: SalesLake) -> DataFrame:
    """Count the rows (``lines``) and non-empty ``files`` in each monthly partition without reading data columns."""
    by_month = filter_dated(lake.locate()).groupBy(*PARTITION_KEYS)
    return by_month.agg(
        count("*").alias("lines"), count_if(col("row_no") == 0).alias("files")
    )


def _repartition_evenly(
    df: DataFrame, file_counts: Mapping[YearMonth, int]
) -> DataFrame:
    """Repartition to one task per output file, distributing each month's rows evenly across its tasks.

    Rows are hashed by source file and row number rather than by value, so duplicate rows do not cause skew.
    """
    task_offsets = accumulate(file_counts.values(), initial=0)
    task_ranges = [
        (*month, offset, num_files)
        for (month, num_files), offset in zip(file_counts.items(), task_offsets)
    ]
    tasks_df = create_small_dataframe(
        df.sparkSession, task_ranges, "year int, month int, first_task int, tasks int"
    )
    task_id = (col("first_task") + pmod(xxhash64("file", "row_no"), col("tasks"))).cast(
        "int"
    )
    result_df = df.join(broadcast(tasks_df), list(PARTITION_KEYS)).repartitionById(
        sum(file_counts.values()), task_id
    )
    return result_df.drop(*POSITION_COLUMNS, "first_task", "tasks")


def compact_partitions(lake: SalesLake, max_rows: int | None = None) -> list[YearMonth]:
    """Compact files with fewer than ``max_rows / 2`` rows in each monthly partition and return the changed months.

    Larger files are not rewritten, so the cost scales with the data appended since the last run. Output files
    target at most 75% of ``max_rows``.
    """
    lake.recover()
    max_rows = (
        max_rows
        or max(int(lake.spark.conf.get("spark.sql.files.maxRecordsPerFile")), 0)
        or MAX_ROWS_PER_FILE
    )
    file_stats_df = (
        filter_dated(lake.locate())
        .groupBy(*PARTITION_KEYS, "file", "file_bytes")
        .count()
    )
    small_files_df = materialize(file_stats_df.filter(col("count") * 2 < max_rows))
    target_file_counts = {}
    for year, month, num_rows, num_files in (
        small_files_df.groupBy(*PARTITION_KEYS)
        .agg(F.sum("count"), count("*"))
        .collect()
    ):
        if (target_count := math.ceil(num_rows / (0.75 * max_rows))) < num_files:
            target_file_counts[year, month] = target_count
    if not target_file_counts:
        return []
    old_files = collect_file_sizes(
        small_files_df.filter(lake.within(target_file_counts))
    )
    return lake.rewrite(
        old_files,
        _repartition_evenly(lake.locate(old_files), target_file_counts),
        clustered=True,
    ).partitions
