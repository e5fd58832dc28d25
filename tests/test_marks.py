"""Tests for row-position bitmaps and the shuffle-free rewrites they enable."""

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, sha2

from depotlake.jobs import deliveries, repair
from depotlake.operators import joins
from depotlake.sources.marks import RowBitmap, find_matching_positions
from tests.compare import assert_same_rows
from tests.rows import make_raw_lines, make_sale, make_sales_df
from tests.work import recorded_work

ORDERS = 4000
PRODUCT_BYTES = 512

# Large enough to broadcast the row bitmaps of a few files, but not 200 keys.
BROADCAST_BYTES = 8000


def make_wide_orders(spark: SparkSession) -> DataFrame:
    """Build one row per order, each with a long, incompressible synthetic product name."""
    product = concat(
        *[
            sha2(concat("order_id", lit(f"/{part}")), 512)
            for part in range(PRODUCT_BYTES // 128)
        ]
    )
    ids_df = spark.range(ORDERS).select(col("id").cast("string").alias("order_id"))
    return ids_df.crossJoin(
        make_sales_df(spark, make_sale()).drop("order_id")
    ).withColumn("product", product)


@pytest.mark.parametrize(
    "broadcast_limit", [joins.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_bitmap_selects_rows_at_word_and_block_boundaries(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_limit)
    df = spark.range(60_000).selectExpr(
        "id", "string(id % 2) AS file", "9L AS file_bytes", "id div 2 AS row_no"
    )
    is_target = col("id").isin(
        [2 * row_no for row_no in (0, 31, 32, 63, 64, 8191, 8192, 29_999)] + [3]
    )
    bitmap = RowBitmap(
        find_matching_positions(df, df.filter(is_target).select("id"), ["id"])
    )
    assert bitmap.broadcast == bool(broadcast_limit)
    assert_same_rows(bitmap.pick(df, marked=True), df.filter(is_target))
    assert_same_rows(
        bitmap.pick(df, marked=False).select("id"), df.filter(~is_target).select("id")
    )


def test_large_upsert_does_not_shuffle_unchanged_rows(
    spark, lake, monkeypatch, tmp_path
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", BROADCAST_BYTES)
    lake.append(
        make_wide_orders(spark).unionByName(
            make_sales_df(
                spark, make_sale(None, order_id="0"), make_sale(None, order_id=None)
            )
        )
    )
    raw_df = make_raw_lines(
        spark,
        *[{"order_id": str(i)} for i in range(0, ORDERS, 20)],
        {"order_id": None},
        {},
    )
    expected = [(None, ORDERS - 200 + 1), ("replaced", 200), ("inserted", 2)]

    with recorded_work(spark, tmp_path) as metrics:
        deliveries.upsert_resent_orders(lake, raw_df)
    assert_same_rows(lake.read().groupBy("origin").count(), expected)
    assert metrics.shuffled_bytes < ORDERS * PRODUCT_BYTES / 2

    deliveries.upsert_resent_orders(lake, raw_df)
    assert_same_rows(lake.read().groupBy("origin").count(), expected)


def test_large_deduplication_does_not_shuffle_retained_rows(
    spark, lake, monkeypatch, tmp_path
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", BROADCAST_BYTES)
    original_df = make_wide_orders(spark).unionByName(
        make_sales_df(
            spark, make_sale(None, order_id="0"), make_sale(None, order_id="0")
        )
    )
    duplicates_df = original_df.filter("order_id % 20 = 0").withColumn(
        "loaded_at", expr("loaded_at + INTERVAL 1 HOUR")
    )
    lake.append(original_df.union(duplicates_df))

    with recorded_work(spark, tmp_path) as metrics:
        removed_df = repair.remove_duplicate_loads(lake)
    assert_same_rows(lake.read().select(*original_df.columns), original_df)
    assert_same_rows(removed_df.select(*duplicates_df.columns), duplicates_df)
    assert metrics.shuffled_bytes < ORDERS * PRODUCT_BYTES / 2
