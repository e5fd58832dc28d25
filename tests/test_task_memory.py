"""Test that per-task memory usage in maintenance jobs does not grow with the size of the lake."""

from datetime import date

import pytest

from depotlake import session
from depotlake.jobs import repair, summary
from depotlake.operators import joins
from tests.compare import assert_same_rows
from tests.rows import make_sale, make_sales_df
from tests.work import recorded_work


@pytest.fixture
def measured_broadcasts_only(spark):
    """Disable automatic broadcast joins so Spark does not broadcast a table just because the test data is small."""
    with session.temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


@pytest.mark.parametrize(("rows", "tasks"), [(0, "4"), (40, "4"), (91, "10")])
def test_shuffle_partitions_scale_with_row_count_within_context(
    spark, monkeypatch, rows, tasks
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    with session.scaled_shuffle_partitions(spark.range(rows)):
        assert spark.conf.get("spark.sql.shuffle.partitions") == tasks
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"


def test_imputing_dates_for_many_orders_does_not_sort_lake(
    spark, lake, monkeypatch, tmp_path, measured_broadcasts_only
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    order_ids = ("agreed", "split", None)
    lines = [
        make_sale(day, order_id=order_id)
        for order_id in order_ids
        for day in (date(2025, 5, 7), None)
    ]
    lake.append(
        make_sales_df(
            spark,
            *lines,
            make_sale(date(2025, 6, 1), order_id="split"),
            make_sale(None, order_id="alone"),
        )
    )
    with recorded_work(spark, tmp_path) as metrics:
        repair.impute_dates_from_orders(lake)
    unchanged_rows = [
        ("agreed", 5),
        ("split", 5),
        ("split", 6),
        ("split", None),
        (None, 5),
        (None, None),
        ("alone", None),
    ]
    assert_same_rows(
        lake.read().select("order_id", "month", "origin"),
        [
            ("agreed", 5, repair.DATED_BY_ORDER),
            *[(*row, None) for row in unchanged_rows],
        ],
    )
    assert not metrics.sorted_by("order_id")


def test_summary_distributes_customers_of_one_group_across_small_tasks(
    spark, lake, monkeypatch, tmp_path
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 200)
    lines = [make_sale(customer_id=f"CUS{i % 3000}") for i in range(4000)]
    lake.append(make_sales_df(spark, *lines, make_sale(customer_id=None)))
    with recorded_work(spark, tmp_path) as metrics:
        summary_table = summary.refresh_monthly_summary(lake)
    assert_same_rows(
        summary_table.read().select("lines", "customers", "revenue"),
        [(4001, 3000, 40010.0)],
    )
    assert metrics.most_shuffled_rows < 300


def test_normalizing_many_labels_does_not_sort_lake(
    spark, lake, monkeypatch, tmp_path, measured_broadcasts_only
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 500)
    canonical_rows = [make_sale(product=f"Cola {i}") for i in range(20)]
    variant_rows = [make_sale(product=f"COLA {i}", region="north") for i in range(20)]
    lake.append(
        make_sales_df(
            spark, *canonical_rows * 2, *variant_rows, make_sale(product=None)
        )
    )
    with recorded_work(spark, tmp_path) as metrics:
        repair.normalize_labels(lake)
    expected = make_sales_df(spark, *canonical_rows * 3, make_sale(product=None))
    assert_same_rows(lake.read().select(*expected.columns), expected)
    assert not any(map(metrics.sorted_by, repair.LABEL_COLUMNS))
