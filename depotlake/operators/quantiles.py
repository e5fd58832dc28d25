"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module first
counts and ranks the values across tasks, then computes quantiles as regular aggregates over the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from depotlake.operators.ordered import with_ordered_window_columns


def rank_values(
    df: DataFrame, group_keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Build a cumulative frequency table with one row per group and non-null value, plus any ``extra_aggs``.

    ``frequency`` is the row count for the value, ``up_to`` is the group's cumulative count up to and
    including that value, and ``group_size`` is the group's total count of non-null values.
    """
    counts_df = (
        df.dropna(subset=value_col)
        .groupBy(*group_keys, value_col)
        .agg(count("*").alias("frequency"), *extra_aggs)
    )
    return with_ordered_window_columns(
        counts_df,
        group_keys,
        [value_col],
        running={"up_to": "frequency"},
        totals={"group_size": "frequency"},
    )


def lower_percentile(value_col: str, percent: int) -> Column:
    """Aggregate ``rank_values`` output to the smallest value whose cumulative share reaches ``percent``."""
    return F.min(
        when(col("up_to") * 100 >= col("group_size") * percent, col(value_col))
    )


def interpolated_percentile(value_col: str, percent: int) -> Column:
    """Aggregate ``rank_values`` output by interpolating linearly at zero-based index ``percent / 100 * (n - 1)``."""
    scaled_target_index = (col("group_size") - 1) * percent
    scaled_last_index = (col("up_to") - 1) * 100
    lower_value = F.min(
        when(scaled_last_index + 100 > scaled_target_index, col(value_col))
    ).cast("double")
    upper_value = F.min(
        when(scaled_last_index >= scaled_target_index, col(value_col))
    ).cast("double")
    return (
        lower_value
        + (upper_value - lower_value) * (F.max(scaled_target_index) % 100) / 100
    )
