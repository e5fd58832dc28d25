"""Compare reports and estimates with brute-force results on data with nulls, duplicates, ties and key skew."""

import math
import random
from collections import Counter
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from depotlake.functions.money import revenue as revenue_sum
from depotlake.functions.money import units
from depotlake.operators import itemsets
from depotlake.reports import baskets, customers, estimates, revenue
from tests.compare import assert_same_rows
from tests.rows import INF, NAN, make_sale, make_sales_df
from tests.work import recorded_work


@pytest.fixture(scope="module")
def lines() -> list[dict]:
    rng = random.Random(8)
    return [
        make_sale(
            rng.choice(
                [
                    None,
                    *[
                        date(year, month, 5)
                        for year in (2024, 2025)
                        for month in (1, 2)
                    ],
                ]
            ),
            order_id=rng.choice([None, "ORD0", *[f"ORD{rng.randrange(300)}"] * 4]),
            customer_id=rng.choice(
                [None, "", "CUS0", "CUS0", *[f"CUS{rng.randrange(200)}"] * 3]
            ),
            product=rng.choice([None, "Cola", f"P{rng.randrange(30)}"]),
            region=rng.choice([None, "North", "north"]),
            category=rng.choice([None, "Soft"]),
            totalprice=rng.choice(
                [None, NAN, INF, 0.0, *[round(rng.uniform(-20, 200), 3)] * 8]
            ),
        )
        for _ in range(3000)
    ]


def test_sales_cube_matches_builtin_cube(spark, lines):
    sales_df = make_sales_df(spark, *lines)
    count_exprs = [
        F.count("*"),
        count_distinct("order_id"),
        count_distinct("customer_id"),
    ]
    builtin_cube = sales_df.dropna(subset=["year", "month"]).cube(
        *revenue.CUBE_DIMENSIONS
    )
    expected = builtin_cube.agg(
        *count_exprs, units(), revenue_sum(), F.grouping_id()
    ).collect()
    assert_same_rows(
        revenue.sales_cube(sales_df), [(row[-1], *row[:-1]) for row in expected]
    )


def test_sales_cube_preaggregates_orders_in_same_cells(spark, tmp_path):
    order_ids_df = spark.range(5000).select(col("id").cast("string").alias("order_id"))
    sales_df = order_ids_df.crossJoin(
        make_sales_df(spark, make_sale(), make_sale(category=None)).drop("order_id")
    )
    with recorded_work(spark, tmp_path) as metrics:
        cube_rows = revenue.sales_cube(sales_df).collect()
    assert [(row.orders, row.customers) for row in cube_rows] == [(5000, 1)] * 24
    assert metrics.most_rows <= 10_000


def test_revenue_trend_compares_calendar_months_not_adjacent_rows(spark):
    monthly_totals = [
        (2024, 1, 8.0),
        (2024, 12, 2.0),
        (2025, 1, 10.0),
        (2025, 3, 1.0),
        (2025, 13, 99.0),
    ]
    trend_df = revenue.monthly_revenue_trend(
        make_sales_df(
            spark,
            *[make_sale(year=y, month=m, totalprice=t) for y, m, t in monthly_totals],
        )
    )
    assert_same_rows(
        trend_df.filter("year = 2025").drop("category", "year"),
        [(1, 10.0, 2.0, 8.0, 10.0, 0.25), (3, 1.0, 0.0, 0.0, 11.0, None)],
    )


def test_moving_sums_include_sales_before_start_date(spark):
    sales_df = make_sales_df(
        spark,
        make_sale(date(2025, 4, 4)),
        make_sale(date(2025, 5, 2)),
        make_sale(date(2025, 4, 30), region="Closed"),
    )
    daily_df = revenue.daily_moving_revenue(
        sales_df, date(2025, 5, 1), date(2025, 5, 3)
    ).orderBy("sales_date")
    assert [row[2:] for row in daily_df.collect()] == [
        (0, 0, 0, 10),
        (1, 10, 10, 10),
        (0, 0, 10, 10),
    ]


def test_volume_effect_rounds_ties_away_from_zero(spark):
    yearly_sales = [
        ("up", 2024, 2, 0.01),
        ("up", 2025, 3, 1.0),
        ("down", 2024, 2, 0.01),
        ("down", 2025, 1, 1.0),
    ]
    yearly_sales += [("gap", 2023, 1, 1.0), ("gap", 2025, 1, 1.0)]
    sales_df = make_sales_df(
        spark,
        *[
            make_sale(product=p, year=y, quantity=q, totalprice=t)
            for p, y, q, t in yearly_sales
        ],
    )
    bridge_df = revenue.price_volume_bridge(sales_df).select(
        "product", "volume_effect", "price_effect"
    )
    assert_same_rows(bridge_df, [("up", 0.01, 0.98), ("down", -0.01, 1.0)])


def test_rfm_scores_count_strictly_lower_ranked_customers(spark, many_tasks, lines):
    rfm_rows = customers.customer_rfm(
        make_sales_df(spark, *lines), date(2025, 2, 5)
    ).collect()
    rfm_values = [(-row.recency_days, row.orders, row.revenue) for row in rfm_rows]
    for row, current in zip(rfm_rows, rfm_values):
        lower_counts = [
            sum(other[i] < current[i] for other in rfm_values) for i in range(3)
        ]
        assert [row.r_score, row.f_score, row.m_score] == [
            1 + 5 * count // len(rfm_rows) for count in lower_counts
        ]


def test_abc_class_uses_cumulative_share_of_higher_ranked_customers(spark, many_tasks):
    totals = {"a": 40.0, "b": 40.0, "c": 15.0, "d": 5.0, "e": 0.0, "f": -9.0}
    ranked_df = customers.customer_revenue_concentration(
        make_sales_df(
            spark,
            *[
                make_sale(customer_id=customer_id, totalprice=total)
                for customer_id, total in totals.items()
            ],
        )
    )
    expected = [
        ("a", 1, 0.4, "A"),
        ("b", 2, 0.8, "A"),
        ("c", 3, 0.95, "B"),
        ("d", 4, 1.0, "C"),
    ]
    assert_same_rows(ranked_df.drop("revenue"), expected)


def test_returns_are_checked_against_all_earlier_purchases(spark):
    sales_df = make_sales_df(
        spark,
        *[
            make_sale(date(2025, 5, d), quantity=q)
            for d, q in [(1, -1), (2, 5), (2, -2), (3, -3)]
        ],
    )
    actual = [
        (r.return_date.day, r.returned_units, r.finding)
        for r in customers.match_returns(sales_df).collect()
    ]
    assert_same_rows(
        actual, [(1, 1, "no_purchase"), (2, 2, "ok"), (3, 3, "more_than_bought")]
    )


def make_basket_lines(spark, basket_items: list[set]):
    """Build a sales DataFrame with two rows per basket item, plus rows with a null order ID or product."""
    rows = [
        make_sale(order_id=f"ORD{i}", product=name)
        for i, basket in enumerate(basket_items)
        for name in basket
    ]
    return make_sales_df(
        spark,
        *rows,
        *rows,
        make_sale(order_id=None),
        make_sale(order_id="empty", product=None),
    )


def test_basket_pairs_are_exact_for_small_and_large_baskets(spark, monkeypatch):
    monkeypatch.setattr(itemsets, "TILE_ITEMS", 16)
    monkeypatch.setattr(itemsets, "TILE_BASKETS", 4)
    rng = random.Random(9)
    names = [f"P{i}" for i in range(60)]
    basket_items = [
        set(rng.sample(names, size))
        for size in [1, 2, 5, 16] * 15 + [17, 25] * 5 + [60]
    ]
    item_counts = Counter(name for basket in basket_items for name in basket)
    pair_counts = Counter(
        pair for basket in basket_items for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (
            a,
            b,
            n,
            n / item_counts[a],
            n / item_counts[b],
            n * len(basket_items) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), n in pair_counts.items()
        if n >= 5
    ]
    assert_same_rows(
        baskets.basket_pairs(make_basket_lines(spark, basket_items)), expected
    )


def test_frequent_baskets_returns_all_frequent_itemsets(spark):
    rng = random.Random(10)
    basket_items = [
        set(rng.sample("abcdefgÄ", rng.randint(1, 6))) | {f"rare{i}"} for i in range(60)
    ]
    itemset_counts = Counter(
        s
        for basket in basket_items
        for size in range(2, 8)
        for s in combinations(sorted(basket), size)
    )
    frequent = {itemset: n for itemset, n in itemset_counts.items() if n >= 5}
    expected = [
        (
            "\n".join(itemset),
            len(itemset),
            n,
            n / 60,
            not any(set(itemset) < set(other) for other in frequent),
        )
        for itemset, n in frequent.items()
    ]
    assert_same_rows(
        baskets.frequent_baskets(make_basket_lines(spark, basket_items)), expected
    )


def test_order_with_every_product_counts_toward_min_support(spark):
    bundles = [{f"P{i}a", f"P{i}b", f"P{i}c"} for i in range(700)]
    sales_df = make_basket_lines(spark, bundles * 4 + [set.union(*bundles)])
    counts_df = (
        baskets.frequent_baskets(sales_df)
        .groupBy("set_size", "baskets", "maximal")
        .count()
    )
    assert_same_rows(counts_df, [(2, 5, False, 2100), (3, 5, True, 700)])


def test_approx_customer_counts_are_accurate_at_every_grain_and_ignore_duplicates(
    spark, lines
):
    high_cardinality_df = spark.range(100_000).selectExpr(
        "string(id) AS customer_id",
        "2025 AS year",
        "int(id % 2 + 1) AS month",
        "'South' AS region",
    )
    sales_df = (
        make_sales_df(spark, *lines)
        .select(*high_cardinality_df.columns)
        .union(high_cardinality_df)
    )
    exact = sales_df.dropna(subset=["customer_id", "year"]).rollup(
        "year", "month", "region"
    )
    exact = exact.agg(
        F.grouping_id(), F.count("*"), count_distinct("customer_id")
    ).collect()
    approx, approx_with_duplicates = (
        {
            row[:4]: row[4:]
            for row in estimates.approx_active_customers(
                estimates.build_customer_sketches(df)
            ).collect()
        }
        for df in (sales_df, sales_df.union(sales_df))
    )
    assert len(approx) == len(exact)
    for year, month, region, grouping_id, row_count, distinct_count in exact:
        key = (
            {0: "region", 1: "month", 3: "year", 7: "all"}[grouping_id],
            year,
            month,
            region,
        )
        assert approx[key] == (row_count, pytest.approx(distinct_count, rel=0.05))
        assert approx_with_duplicates[key] == (2 * row_count, approx[key][1])


def test_approx_quantiles_are_input_values_within_rank_error(spark, lines):
    actual = estimates.approx_amount_quantiles(
        make_sales_df(spark, *lines).repartition(4)
    ).collect()
    assert {row.category for row in actual} == {None, "Soft"}
    for row in actual:
        totals = [
            line["totalprice"] for line in lines if line["category"] == row.category
        ]
        totals = sorted(
            total for total in totals if total is not None and math.isfinite(total)
        )
        assert row.lines == len(totals)
        for quantile, value in zip((0.5, 0.9, 0.99), (row.p50, row.p90, row.p99)):
            ranks = [rank for rank, total in enumerate(totals, 1) if total == value]
            assert (
                min(abs(rank - quantile * row.lines) for rank in ranks)
                <= 0.001 * row.lines + 1
            )


def test_heavy_hitter_pairs_are_counted_exactly(spark, lines):
    pair_counts = Counter(
        pair
        for line in lines
        if None not in (pair := (line["customer_id"], line["product"]))
    )
    expected = [
        (*pair, n, pair_counts.total())
        for pair, n in pair_counts.items()
        if n * 150 >= pair_counts.total()
    ]
    assert_same_rows(
        estimates.approx_heavy_customer_products(
            make_sales_df(spark, *lines), one_in=150
        ),
        expected,
    )


def test_sample_keeps_whole_orders_and_is_deterministic_per_seed(spark, lines):
    def collect_sample(rows: list[dict], seed: int) -> set:
        return set(
            estimates.summarize_sample(
                estimates.sample_orders(make_sales_df(spark, *rows), 20, seed)
            ).collect()
        )

    lines = [*lines, make_sale(date(1970, 1, 1))]
    lines_per_order = Counter(
        key
        for line in lines
        if None not in (key := (line["year"], line["month"], line["order_id"]))
    )
    orders_per_month = Counter(key[:2] for key in lines_per_order)
    sample = collect_sample(lines, seed=1)
    assert Counter(row[:2] for row in sample) == {
        month: min(n, 20) for month, n in orders_per_month.items()
    }
    assert all(
        row.lines == lines_per_order[row[:3]]
        and row.weight == max(orders_per_month[row[:2]] / 20, 1)
        for row in sample
    )
    assert (
        sample == collect_sample(lines[::-1], seed=1) != collect_sample(lines, seed=2)
    )
