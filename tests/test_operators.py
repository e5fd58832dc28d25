"""Tests for the skew-handling operators, compared with plain Python and standard window functions."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    last,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from depotlake.operators import joins, ordered
from depotlake.operators.components import connected_components
from depotlake.operators.ordered import (
    as_of_join,
    with_row_numbers,
    with_ordered_window_columns,
)
from depotlake.operators.quantiles import (
    interpolated_percentile,
    lower_percentile,
    rank_values,
)
from depotlake.operators.versions import with_version_as_of
from depotlake.session import temporary_settings
from depotlake.sources.tables import create_small_dataframe
from tests.compare import assert_same_rows, physical_plan
from tests.rows import timestamp_at, table


@pytest.fixture(autouse=True)
def small_windows(monkeypatch):
    """Lower the window row limit so the larger test groups count as skewed and both code paths are exercised."""
    monkeypatch.setattr(ordered, "MAX_WINDOW_ROWS", 40)


@pytest.fixture
def skewed_rows() -> list[tuple]:
    rng = random.Random(4)
    keys = ["hot"] * 6 + ["a", "b", "z", None]
    return [
        (rng.choice(keys), step, rng.choice([None, None, rng.randint(-9, 9)]))
        for step in range(400)
    ]


@pytest.mark.parametrize("keys", [["key"], []], ids=["groups", "all rows"])
def test_blockwise_window_matches_standard_window(spark, many_tasks, skewed_rows, keys):
    df = create_small_dataframe(spark, skewed_rows, "key string, step int, value int")
    window = Window.partitionBy(*keys).orderBy("step")
    expected_df = df.select(
        "*",
        zeroifnull(F.sum("value").over(window)),
        F.sum("value").over(Window.partitionBy(*keys)),
        last("value", True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    result_df = with_ordered_window_columns(
        df, keys, ["step"], {"so_far": "value"}, {"total": "value"}, {"before": "value"}
    )
    assert_same_rows(result_df, expected_df)


def test_forward_fills_previous_value_across_all_null_blocks(spark, many_tasks):
    df = spark.range(1000).withColumn("value", when(col("id") == 0, 7))
    result_df = with_ordered_window_columns(
        df, [], ["id"], previous={"before": "value"}
    )
    assert_same_rows(result_df.groupBy("before").count(), [(None, 1), (7, 999)])


def test_row_numbering_spreads_large_group_across_partitions(spark, many_tasks):
    rows = (
        with_row_numbers(spark.range(4000), [], ["id"], "place")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert all(row.place == row.id + 1 for row in rows)
    assert len({row.task for row in rows}) > 1


def test_as_of_join_matches_brute_force_search(spark, many_tasks, skewed_rows):
    rows = [
        (key, step // 20, step) for key, step, value in skewed_rows if value is None
    ]
    events = [
        (key, step // 20, value)
        for key, step, value in skewed_rows[40:]
        if value is not None
    ]
    expected = []
    for key, row_time, row_id in rows:
        candidates = [
            (event_time, value)
            for event_key, event_time, value in events
            if event_key == key and event_time <= row_time
        ]
        expected.append(
            (key, row_time, row_id, max(candidates)[1] if candidates else None)
        )
    joined_df = as_of_join(
        create_small_dataframe(spark, rows, "key string, moment int, id int"),
        create_small_dataframe(spark, events, "key string, moment int, value int"),
        ["key"],
        "moment",
    )
    assert_same_rows(joined_df, expected)


def test_quantiles_are_exact(spark, many_tasks, skewed_rows):
    ranked_df = rank_values(
        create_small_dataframe(spark, skewed_rows, "key string, step int, value int"),
        ["key"],
        "value",
    )
    result_df = ranked_df.groupBy("key").agg(
        lower_percentile("value", 95), interpolated_percentile("value", 37)
    )
    expected = []
    for key in {row[0] for row in skewed_rows}:
        values = sorted(
            value
            for row_key, _, value in skewed_rows
            if row_key == key and value is not None
        )
        expected.append(
            (
                key,
                values[math.ceil(len(values) * 95 / 100) - 1],
                float(np.percentile(values, 37)),
            )
        )
    assert_same_rows(result_df, expected)


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(5).sample(range(100, 5100), 5000)
    edges = [
        *zip(chain, chain[1:]),
        *[(50, leaf) for leaf in range(10, 40)],
        (7, 7),
        (1, 2),
        (2, 1),
    ]
    expected = (
        [(node, 100) for node in range(101, 5100)]
        + [(node, 10) for node in [*range(11, 40), 50]]
        + [(2, 1)]
    )
    assert_same_rows(
        connected_components(
            create_small_dataframe(spark, edges, "a bigint, b bigint")
        ),
        expected,
    )


def test_lookup_join_splits_skewed_partition_when_lookup_is_aggregated(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    df = spark.range(90_000).select(
        xxhash64("id"), when(col("id") % 3 > 0, col("id") % 999).alias("key")
    )
    with temporary_settings(spark, skew_join_conf):
        joined_df = joins.lookup_join(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 90_000
        assert "skew=true" in physical_plan(joined_df)


def test_many_to_many_join_spreads_hot_key_across_partitions(spark):
    join_key = when(col("id") % 2 == 0, -1).otherwise(col("id")).alias("key")
    left_df = spark.range(0, 20, numPartitions=1).select(
        join_key, col("id").alias("line")
    )
    right_df = spark.range(5, 2000).select(join_key, col("id").alias("partner"))
    joined_df = joins.join_many_to_many(left_df, right_df, "key")
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize(
    "limit, strategy", [(10**6, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_broadcasts_lookup_table_only_within_size_limit(
    spark, monkeypatch, limit, strategy
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = joins.lookup_join(
            spark.range(1000), joins.prepare_lookup_table(spark.range(100)), ["id"]
        )
        assert strategy in physical_plan(joined_df) and joined_df.count() == 100


def test_resolves_upload_version_as_of_request_time(spark, many_tasks):
    uploads_df = table(
        spark,
        "uploads",
        [
            (5, "b", "k", timestamp_at(10)),
            (2, "b", "k", timestamp_at(20)),
            (3, "b", "k", timestamp_at(20)),
        ],
    )
    requests = [
        ("s3://b/k", timestamp_at(seconds)) for seconds in (9, 10, 19, 20, 20)
    ] + [("s3://b/other", timestamp_at(30))]
    result_df = with_version_as_of(
        create_small_dataframe(
            spark, requests, "object_uri string, moment timestamp_ntz"
        ),
        uploads_df,
        "moment",
    )
    assert_same_rows(
        result_df,
        [
            (*request, version)
            for request, version in zip(requests, [None, 5, 5, 3, 3, None])
        ],
    )
