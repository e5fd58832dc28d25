"""Running totals, previous values and as-of joins over groups that may be too large for one task."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from depotlake.operators.joins import lookup_join, prepare_lookup_table
from depotlake.sources.workspace import materialize

# Groups with more rows than this are split across tasks.
MAX_WINDOW_ROWS = 100_000

_BLOCK = "_block"
_CARRY_IN = "_carry"
_GLOBAL_KEY = "_everything"


def _compute_block_carry_ins(
    blocks: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sum_columns: Collection[str],
    lag_columns: Collection[str],
) -> DataFrame:
    """Compute per-block prefix sums, group totals and previous non-null values for groups that span multiple blocks."""
    sort_key = struct(*order)
    summaries = blocks.groupBy(_BLOCK, *keys).agg(
        *[F.sum(column).alias(f"_sum_{column}") for column in sum_columns],
        *[
            max_by(column, when(isnotnull(column), sort_key)).alias(f"_last_{column}")
            for column in lag_columns
        ],
    )
    window = Window.partitionBy(*keys).orderBy(_BLOCK)
    preceding_window, full_window = (
        window.rowsBetween(Window.unboundedPreceding, end)
        for end in (-1, Window.unboundedFollowing)
    )
    carry_in = struct(
        *[
            F.sum(f"_sum_{column}").over(preceding_window).alias(f"before_{column}")
            for column in sum_columns
        ],
        *[
            F.sum(f"_sum_{column}").over(full_window).alias(f"total_{column}")
            for column in sum_columns
        ],
        *[
            last(f"_last_{column}", True).over(preceding_window).alias(f"last_{column}")
            for column in lag_columns
        ],
    )
    spans_blocks = count("*").over(full_window) > 1
    return summaries.select(
        _BLOCK, *keys, when(spans_blocks, carry_in).alias(_CARRY_IN)
    ).dropna(subset=_CARRY_IN)


@dataclass(frozen=True)
class _WindowScan:
    """Column specification and the two execution strategies for ``with_ordered_window_columns``."""

    order: Sequence[str]
    running: Mapping[str, str]
    totals: Mapping[str, str]
    previous: Mapping[str, str]

    def _within(self, keys: Sequence[str]) -> dict[str, Column]:
        window = Window.partitionBy(*keys).orderBy(*self.order)
        preceding_window, running_window, full_window = (
            window.rowsBetween(Window.unboundedPreceding, end)
            for end in (-1, 0, Window.unboundedFollowing)
        )
        return {
            **{
                name: zeroifnull(F.sum(column).over(running_window))
                for name, column in self.running.items()
            },
            **{
                name: F.sum(column).over(full_window)
                for name, column in self.totals.items()
            },
            **{
                name: last(column, True).over(preceding_window)
                for name, column in self.previous.items()
            },
        }

    def by_window(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        return rows.withColumns(self._within(keys))

    def by_blocks(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Range-partition the rows into blocks of similar size and apply the window to each block independently.

        Groups that span blocks are then adjusted with carry-in values from the other blocks. Only a block's first
        and last groups can span blocks, so there are at most two carry-in rows per block, which are safe to broadcast.
        """
        blocks = materialize(
            rows.repartitionByRange(*keys, *self.order).withColumn(
                _BLOCK, spark_partition_id()
            )
        )
        sum_columns = {*self.running.values(), *self.totals.values()}
        carry_ins = _compute_block_carry_ins(
            blocks, keys, self.order, sum_columns, {*self.previous.values()}
        )
        window_columns = self._within([_BLOCK, *keys])
        carry_in = col(_CARRY_IN)
        for name, column in self.running.items():
            window_columns[name] += zeroifnull(carry_in[f"before_{column}"])
        for name, column in self.totals.items():
            window_columns[name] = coalesce(
                carry_in[f"total_{column}"], window_columns[name]
            )
        for name, column in self.previous.items():
            window_columns[name] = coalesce(
                window_columns[name], carry_in[f"last_{column}"]
            )
        # Hash partitioning on the block id would put several blocks in some partitions and leave others empty.
        repartitioned = blocks.repartitionById(
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), _BLOCK
        )
        joined = lookup_join(
            repartitioned, broadcast(carry_ins), [_BLOCK, *keys], "left"
        )
        return joined.withColumns(window_columns).drop(_BLOCK, _CARRY_IN)


def with_ordered_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    running: Mapping[str, str] | None = None,
    totals: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add window columns partitioned by ``keys`` in ascending ``order``, without sorting a large group in one task.

    Each mapping is from output column to source column: ``running`` sums the source up to and
    including the current row, ``totals`` sums it over the whole group, and ``previous`` takes its last
    non-null value before the current row. ``keys`` and ``order`` together must uniquely identify a row.

    Group sizes are counted first. Only groups with hot keys are split into blocks; the rest use a regular window.
    """
    scan = _WindowScan(order, running or {}, totals or {}, previous or {})
    if not keys:
        return scan.by_blocks(
            rows.withColumn(_GLOBAL_KEY, lit(True)), [_GLOBAL_KEY]
        ).drop(_GLOBAL_KEY)
    rows = materialize(rows)
    hot_keys = (
        rows.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > MAX_WINDOW_ROWS)
        .drop("_rows")
    )
    if hot_keys.isEmpty():
        return scan.by_window(rows, keys)
    hot_keys = prepare_lookup_table(hot_keys)
    non_skewed = scan.by_window(lookup_join(rows, hot_keys, keys, "left_anti"), keys)
    return non_skewed.unionByName(
        scan.by_blocks(lookup_join(rows, hot_keys, keys, "left_semi"), keys)
    )


def with_row_numbers(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add 1-based row numbers per group, or globally if ``keys`` is empty, splitting large groups across tasks."""
    return with_ordered_window_columns(
        rows.withColumn("_one", lit(1)), keys, order, running={name: "_one"}
    ).drop("_one")


def as_of_join(
    rows: DataFrame, events: DataFrame, keys: Sequence[str], moment: str
) -> DataFrame:
    """Left join each row to the latest event with the same ``keys`` at or before its ``moment``.

    Ties between events are broken by the greatest values in their remaining columns. Rows and events are
    unioned into one timeline, which avoids a many-to-many join on hot keys. Rows should include an id
    so that those with the same key and ``moment`` can be distributed across tasks.
    """
    join_columns = [*keys, moment]
    row_columns = [name for name in rows.columns if name not in join_columns]
    event_values = struct(
        *[name for name in events.columns if name not in join_columns]
    )
    timeline = rows.withColumn("_is_row", lit(True)).unionByName(
        events.select(
            *join_columns, lit(False).alias("_is_row"), event_values.alias("_event")
        ),
        allowMissingColumns=True,
    )
    with_latest_event = with_ordered_window_columns(
        timeline,
        keys,
        [moment, "_is_row", "_event", *row_columns],
        previous={"_latest": "_event"},
    )
    return with_latest_event.filter("_is_row").select(*rows.columns, "_latest.*")
