"""Tests for the models: holdout accuracy, no future data leakage, and small or edge-case inputs."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from depotlake.jobs.load import parse_lines
from depotlake.models import anomalies, customers, demand, headers, recommendations
from depotlake.operators import joins
from depotlake.operators.cleaning import clean_files
from depotlake.plans import learning
from depotlake.sources.tables import read_table
from tests.compare import assert_same_rows, physical_plan, run_sql
from tests.rows import NAN, make_sale, make_sales_df, upload_lines

CUTOFF = date(2025, 3, 31)

POPULAR_PRODUCT_HITS_SQL = """
    WITH bought AS (
        SELECT DISTINCT customer_id, product, order_date >= '2025-01-01' AS later FROM sales_history
        WHERE customer_id IS NOT NULL AND product IS NOT NULL AND order_date IS NOT NULL),
    known AS (SELECT * FROM bought WHERE NOT later),
    offered AS (
        SELECT customer_id, product
        FROM (SELECT DISTINCT customer_id FROM known)
        CROSS JOIN (SELECT product, count(*) AS buyers FROM known GROUP BY ALL)
        ANTI JOIN known USING (customer_id, product)
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY buyers DESC, product) <= 10)
    SELECT count(*) FROM offered JOIN bought USING (customer_id, product)"""


def before_cutoff(days: int) -> date:
    return CUTOFF - timedelta(days=days)


def root_mean_square(values: pd.Series) -> float:
    return float(np.sqrt((values.astype(float) ** 2).mean()))


def test_forecast_beats_prior_year_baseline(spark, data_root):
    forecast_pdf = learning.forecast_weekly_demand(
        spark, str(data_root / "sf0.01")
    ).toPandas()
    rmse = root_mean_square(forecast_pdf.forecast_units - forecast_pdf.actual_units)
    baseline_rmse = root_mean_square(
        forecast_pdf.baseline_units - forecast_pdf.actual_units
    )
    assert rmse <= 0.9 * baseline_rmse
    assert (
        np.isfinite(forecast_pdf.forecast_units).all()
        and (forecast_pdf.forecast_units >= 0).all()
    )


def test_forecasts_constant_demand_without_future_leakage(spark):
    steady_sales = [
        make_sale(before_cutoff(7 * week), quantity=10) for week in range(1, 120)
    ]
    edge_cases = [
        make_sale(date(1970, 1, 1), product="Old", category=None),
        make_sale(None),
        make_sale(before_cutoff(3), quantity=-99),
    ]
    future_sales = [
        make_sale(CUTOFF, quantity=500, category="Other"),
        make_sale(CUTOFF, product="New"),
    ]
    forecast_df = demand.forecast_weekly_demand(
        make_sales_df(spark, *steady_sales, *edge_cases, *future_sales),
        CUTOFF,
        horizon=2,
    ).drop("week_start")
    assert_same_rows(
        forecast_df,
        [
            ("Cola", 10.0, 500, 10),
            ("Cola", 10.0, 0, 10),
            ("Old", 0.0, 0, 0),
            ("Old", 0.0, 0, 0),
        ],
    )


def test_elasticity_recovers_known_slope_despite_price_outliers(spark):
    elastic_sales = [
        make_sale(unit_price=price, quantity=int(64 / price**2))
        for price in (1.0, 2.0, 4.0)
    ] * 10
    inelastic_sales = [
        make_sale(product="Salt", unit_price=price) for price in (1.0, 2.0)
    ] * 15
    edge_cases = [
        make_sale(unit_price=200.0),
        make_sale(unit_price=NAN),
        make_sale(quantity=0),
        *[make_sale(product="One price")] * 30,
    ]
    elasticity_df = demand.price_elasticity(
        make_sales_df(spark, *elastic_sales, *inelastic_sales, *edge_cases)
    ).drop("customer_type")
    assert_same_rows(
        elasticity_df,
        [
            ("Cola", 30, -2.0, float(np.log(64)), 1.0),
            ("Salt", 30, 0.0, float(np.log(5)), None),
        ],
    )


def test_repeat_purchase_model_meets_auc_threshold(spark, data_root):
    scored_pdf = learning.predict_repeat_purchase(
        spark, str(data_root / "sf0.01")
    ).toPandas()
    positive_scores, negative_scores = (
        scored_pdf.probability[scored_pdf.ordered_again == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.8 and scored_pdf.probability.between(0, 1).all()


def test_repeat_purchase_probabilities_ignore_future_orders(spark, data_dir):
    history_df = read_table(spark, data_dir, "sales_history")
    with_future_df, without_future_df = (
        customers.predict_repeat_purchase(df, CUTOFF).drop("ordered_again")
        for df in (history_df, history_df.where(col("order_date") < CUTOFF))
    )
    assert_same_rows(with_future_df, without_future_df)


def test_repeat_purchase_probability_is_half_without_training_data(spark):
    history_df = make_sales_df(
        spark,
        make_sale(before_cutoff(2)),
        make_sale(CUTOFF),
        make_sale(None),
        make_sale(customer_id=None),
    )
    assert_same_rows(
        customers.predict_repeat_purchase(history_df, CUTOFF), [("CUS1", 2, 0.5, True)]
    )


def test_segments_are_compact_and_ordered_by_revenue(spark, data_root):
    segments_pdf = learning.segment_customers(
        spark, str(data_root / "sf0.01")
    ).toPandas()
    log_features = np.log1p(
        segments_pdf[["recency_days", "orders", "revenue"]].clip(lower=0)
    )
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(segments_pdf.segment).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.revenue.is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[segments_pdf.index, segments_pdf.segment].sum()
        <= 0.4 * (points**2).to_numpy().sum()
    )


@pytest.mark.parametrize(
    "totals, segments", [([], []), ([5.0, 5.0], [0, 0]), ([-5.0, 900.0], [0, 1])]
)
def test_fewer_customers_than_segments(spark, totals, segments):
    history_df = make_sales_df(
        spark,
        *[
            make_sale(before_cutoff(1), customer_id=f"CUS{i}", totalprice=t)
            for i, t in enumerate(totals)
        ],
    )
    assert_same_rows(
        customers.segment_customers(history_df, CUTOFF).select("revenue", "segment"),
        zip(totals, segments),
    )


def test_recommendations_beat_popularity_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    [(baseline_hits,)] = run_sql(POPULAR_PRODUCT_HITS_SQL, data_dir).fetchall()
    assert (
        learning.recommend_products(spark, data_dir).where("bought_later").count()
        > baseline_hits
    )


def test_recommendations_rank_unpurchased_products_without_future_leakage(spark):
    rng = random.Random(11)
    all_products = [f"P{i}" for i in range(14)]
    purchases = {
        f"CUS{i}": set(rng.sample(all_products, i % 14 + 1)) for i in range(42)
    }
    past_sales = [
        make_sale(before_cutoff(1), customer_id=c, product=p)
        for c, products in purchases.items()
        for p in products
    ]
    future_sales = [
        make_sale(CUTOFF, customer_id=c, product=p)
        for c in ("CUS0", "new")
        for p in [*all_products, "new"]
    ]
    edge_cases = [
        make_sale(None, product="undated"),
        make_sale(before_cutoff(1), product=None),
    ]
    recs = recommendations.recommend_products(
        make_sales_df(spark, *past_sales, *past_sales, *future_sales, *edge_cases),
        CUTOFF,
    ).collect()

    for customer, products in purchases.items():
        customer_recs = sorted(row for row in recs if row.customer_id == customer)
        assert [row.place for row in customer_recs] == list(
            range(1, min(10, 14 - len(products)) + 1)
        )
        assert len(
            {row.product for row in customer_recs} & set(all_products) - products
        ) == len(customer_recs)
        assert [row.score for row in customer_recs] == sorted(
            (row.score for row in customer_recs), reverse=True
        )
        assert all(row.bought_later == (customer == "CUS0") for row in customer_recs)
    without_future_df = recommendations.recommend_products(
        make_sales_df(spark, *past_sales), CUTOFF
    ).drop("bought_later")
    assert_same_rows(without_future_df, [row[:-1] for row in recs])


def test_recommendations_respect_broadcast_size_limit(spark, monkeypatch):
    rng = random.Random(16)
    sales = [
        make_sale(
            before_cutoff(1),
            customer_id=f"CUS{i % 30}",
            product=f"P{rng.randrange(20)}",
        )
        for i in range(150)
    ]
    history_df = make_sales_df(spark, *sales)
    expected = recommendations.recommend_products(
        history_df, CUTOFF, passes=1
    ).collect()

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    recs_df = recommendations.recommend_products(history_df, CUTOFF, passes=1)
    assert_same_rows(recs_df, expected)
    assert "BroadcastExchange" not in physical_plan(recs_df)


def test_detects_injected_load_faults_without_false_positives(spark):
    rng = random.Random(12)
    sales = [make_sale(None), make_sale(date(1970, 1, 1)), make_sale(region=None)]
    faults = {
        30: "missing_load",
        61: "doubled_load",
        90: "misread_prices",
        110: "lost_totals",
    }
    for days_ago in range(140):
        day, fault = before_cutoff(days_ago), faults.get(days_ago)
        base_count = 0 if fault == "missing_load" else 10 if day.weekday() == 6 else 40
        for i in range(round(base_count * rng.uniform(0.9, 1.1))):
            total = {"misread_prices": 1000.0, "lost_totals": NAN}.get(
                fault, rng.uniform(8, 12)
            )
            sales += [make_sale(day, order_id=f"ORD{i}", totalprice=total)] * (
                2 if fault == "doubled_load" else 1
            )
    anomalies_df = anomalies.detect_revenue_anomalies(
        make_sales_df(spark, *sales), before_cutoff(-1)
    )
    expected = [(before_cutoff(days_ago), fault) for days_ago, fault in faults.items()]
    assert_same_rows(anomalies_df.select("sales_date", "suspected_cause"), expected)


def test_flags_every_outage_day_and_ignores_outlier_dates(spark):
    rng = random.Random(15)
    outages = {f"{days} days": range(100, 100 + days) for days in (1, 15, 30, 90)}
    outages |= {"ongoing": range(1, 41), "none": []}
    outlier_dates = date(1970, 1, 1), date(2099, 12, 31)
    sales = [
        make_sale(day, region=region)
        for region in [*outages, "stray"]
        for day in outlier_dates
    ]
    for days_ago in range(1, 366):
        active_regions = [
            region for region in outages if days_ago not in outages[region]
        ]
        for region in active_regions:
            sales += [
                make_sale(before_cutoff(days_ago), region=region, order_id=str(n))
                for n in range(rng.randint(9, 11))
            ]
        sales += [make_sale(before_cutoff(days_ago), region="quiet")] * (
            rng.random() < 0.3
        )
    sales.append(
        make_sale(before_cutoff(50), region="none", quantity=5000, totalprice=10_000.0)
    )

    history_df = make_sales_df(spark, *sales)
    columns = ["region", "sales_date", "suspected_cause"]
    missing_loads = [
        (region, before_cutoff(days_ago), "missing_load")
        for region, offsets in outages.items()
        for days_ago in offsets
    ]
    assert_same_rows(
        anomalies.detect_revenue_anomalies(history_df, CUTOFF).select(*columns),
        missing_loads,
    )
    with_peaks_df = anomalies.detect_revenue_anomalies(
        history_df, CUTOFF, before_cutoff(365), with_peaks=True
    )
    assert_same_rows(
        with_peaks_df.select(*columns),
        [*missing_loads, ("none", before_cutoff(50), "unexplained_peak")],
    )


def test_forecast_uses_seasonality_seen_only_in_older_years(spark):
    weeks = [*range(1, 14), *range(5 * 52 - 3, 5 * 52 + 14)]
    history = [
        make_sale(before_cutoff(7 * week), quantity=60 if week == 5 * 52 else 10)
        for week in weeks
    ]
    assert (
        demand.forecast_weekly_demand(make_sales_df(spark, *history), CUTOFF, horizon=1)
        .first()
        .forecast_units
        == 20
    )


def test_matches_unknown_headers_by_values_and_skips_unrelated_columns(spark):
    rng = random.Random(13)

    def make_records(suffix: str = "") -> list[str]:
        return [
            f"ORD{i},{rng.uniform(1, 9):.2f},{rng.randint(1, 30)},2025-05-{i + 1:02}{suffix}"
            for i in range(30)
        ]

    files = {
        1: ["Order_ID,Unit_Price,Quantity,Order_Date", *make_records()],
        2: [
            "Auftrag,Preis,Menge,Datum,Notiz,",
            *make_records(",bitte klingeln,"),
            "short",
        ],
        3: [
            "Order_ID,Unit_Price,Quantity,Order_Date,Shipped",
            *make_records(",2025-06-01"),
        ],
    }
    lines_df = upload_lines(spark, files)
    layouts_df = parse_lines(lines_df, "upload_id").layouts
    matches_df = headers.match_unknown_headers(lines_df, layouts_df, "upload_id")
    expected = {
        "Auftrag": "order_id",
        "Preis": "unit_price",
        "Menge": "quantity",
        "Datum": "order_date",
    }
    expected |= dict.fromkeys(["Notiz", "", "Shipped"])
    assert dict(matches_df.select("raw_name", "suggested_target").collect()) == expected
    rescued_df = clean_files(
        lines_df,
        headers.apply_matches(layouts_df, matches_df, "upload_id"),
        "upload_id",
    )
    assert (
        rescued_df.dropna(
            subset=["order_id", "unit_price", "quantity", "month"]
        ).count()
        == 30
    )
