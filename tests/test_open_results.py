"""End-to-end tests for results with no exact SQL equivalent, checked against SQL-derived bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from depotlake.plans import dashboard, learning
from depotlake.plans.shared_sql import IS_DATED, HEADERS_CTE, LOADED_CTE, REVENUE
from tests.compare import run_sql


def test_approx_customer_counts_are_within_five_percent(spark, data_dir):
    exact_counts = run_sql(
        f"""SELECT ['region', 'month', 'year', 'all'][bit_count(grouping(year, month, region)) + 1],
                   year, month, region, count(*), count(DISTINCT customer_id)
            FROM sales_history WHERE {IS_DATED} AND customer_id IS NOT NULL GROUP BY ROLLUP (year, month, region)""",
        data_dir,
    )
    expected = {
        row[:4]: (row[4], pytest.approx(row[5], rel=0.05, abs=2))
        for row in exact_counts.fetchall()
    }
    assert {
        row[:4]: row[4:]
        for row in dashboard.approx_active_customers(spark, data_dir).collect()
    } == expected


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    groups = run_sql(
        """SELECT category, customer_type, list(totalprice ORDER BY totalprice) FROM sales_history
           WHERE isfinite(totalprice) GROUP BY ALL""",
        data_dir,
    ).fetchall()
    actual = {
        row[:2]: row[2:]
        for row in dashboard.approx_amount_quantiles(spark, data_dir).collect()
    }
    assert len(actual) == len(groups) > 0
    for category, customer_type, totals in groups:
        row_count, *values = actual[category, customer_type]
        assert row_count == len(totals)
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            tolerance = 0.001 * row_count + 1
            assert (
                bisect_left(totals, value) + 1 - tolerance
                <= quantile * row_count
                <= bisect_right(totals, value) + tolerance
            )


def test_sampled_orders_are_complete_and_weighted(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    orders = run_sql(
        f"""SELECT year, month, order_id, count(*), {REVENUE} FROM sales_history
            WHERE {IS_DATED} AND order_id IS NOT NULL GROUP BY ALL""",
        data_dir,
    ).fetchall()
    orders_per_month = Counter(order[:2] for order in orders)
    sample = dashboard.sample_orders(spark, data_dir).collect()
    assert {row[:5] for row in sample} < set(orders)
    assert Counter(row[:2] for row in sample) == {
        month: min(count, 100) for month, count in orders_per_month.items()
    }
    assert all(
        row.weight == pytest.approx(max(orders_per_month[row[:2]] / 100, 1))
        for row in sample
    )


def test_anomalies_are_rare_and_consistent_with_suspected_cause(spark, data_root):
    flagged_days = learning.detect_revenue_anomalies(
        spark, str(data_root / "sf0.1")
    ).collect()
    checks_by_cause = {
        "missing_load": lambda day: day.lines < day.expected_lines,
        "lost_totals": lambda day: day.revenue < day.expected_revenue,
        "doubled_load": lambda day: day.repeated_lines * 4 >= day.lines,
        "misread_prices": lambda day: day.revenue > day.expected_revenue
        and day.misread_share >= 0.25,
    }
    assert 0 < len(flagged_days) < 0.03 * 16 * 912
    assert all(
        checks_by_cause[day.suspected_cause](day)
        and 2023 <= day.sales_date.year <= 2025
        for day in flagged_days
    )


def test_matched_headers_were_unknown_and_populate_missing_columns(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    unknown_headers = run_sql(
        f"WITH {HEADERS_CTE} SELECT upload_id, raw_name FROM header_fields WHERE target IS NULL",
        data_dir,
    )
    matches = [
        row
        for row in learning.match_unknown_headers(spark, data_dir).collect()
        if row.suggested_target
    ]
    assert matches and {(row.upload_id, row.raw_name) for row in matches} <= set(
        unknown_headers.fetchall()
    )

    row_counts = dict(
        run_sql(
            f"WITH {LOADED_CTE} SELECT upload_id, count(*) FROM loaded GROUP BY ALL",
            data_dir,
        ).fetchall()
    )
    rescued = learning.rescue_unknown_columns(spark, data_dir).collect()
    assert Counter(row.upload_id for row in rescued) == {
        row.upload_id: row_counts[row.upload_id] for row in matches
    }
    for match in matches:
        assert any(
            row.upload_id == match.upload_id and row[match.suggested_target] is not None
            for row in rescued
        )
