"""Registries of the reports, streaming jobs and end-to-end plans that the CLI exposes by name."""

import inspect
from datetime import date, timedelta

from pyspark.sql import DataFrame

from depotlake.models import anomalies, demand, recommendations
from depotlake.models import customers as customer_models
from depotlake.plans import (
    audits,
    dashboard,
    learning,
    live,
    loading,
    maintenance,
    steps,
)
from depotlake.quality import attributes, products, rows
from depotlake.reports import baskets, customers, estimates, revenue
from depotlake.streaming import notifications, orders, runs, waits


def approx_active_customers(sales: DataFrame) -> DataFrame:
    """Build customer sketches from ``sales`` and use them to estimate active customer counts."""
    return estimates.approx_active_customers(estimates.build_customer_sketches(sales))


def daily_moving_revenue(sales: DataFrame, as_of: date) -> DataFrame:
    """Return daily moving revenue for the 365 days before ``as_of``."""
    return revenue.daily_moving_revenue(
        sales, as_of - timedelta(days=365), as_of - timedelta(days=1)
    )


# PLAIN_REPORTS take only the sales DataFrame; DATED_REPORTS also take an as-of date.
PLAIN_REPORTS = (
    revenue.monthly_revenue_trend,
    revenue.sales_cube,
    revenue.top_products_by_region,
    revenue.order_value_distribution,
    revenue.discount_cost,
    revenue.price_volume_bridge,
    customers.customer_revenue_concentration,
    customers.cohort_retention,
    customers.match_returns,
    baskets.basket_pairs,
    baskets.frequent_baskets,
    approx_active_customers,
    estimates.approx_amount_quantiles,
    estimates.approx_heavy_customer_products,
    estimates.sample_orders,
    rows.total_mismatches,
    rows.conflicting_orders,
    rows.late_arrivals,
    rows.revenue_restatements,
    rows.partition_column_stats,
    rows.price_outliers,
    attributes.customer_attribute_history,
    attributes.fill_missing_attributes,
    products.unify_product_names,
    demand.price_elasticity,
)
DATED_REPORTS = (
    anomalies.detect_revenue_anomalies,
    daily_moving_revenue,
    customers.customer_rfm,
    customers.reorder_intervals,
    customer_models.segment_customers,
    customer_models.predict_repeat_purchase,
    demand.forecast_weekly_demand,
    recommendations.recommend_products,
)
REPORTS = {report.__name__: report for report in PLAIN_REPORTS + DATED_REPORTS}

# Streaming jobs that maintain their own output table: name -> (job, source tables).
STREAMS = {
    "daily_revenue": (orders.stream_daily_revenue, ["raw_order_lines"]),
    "current_orders": (orders.stream_current_orders, ["raw_order_lines"]),
    "dispatch_once": (notifications.stream_dispatch_once, ["upload_notifications"]),
    "status_per_hour": (notifications.stream_status_per_hour, ["upload_notifications"]),
    "settled_objects": (waits.stream_settled_objects, ["size_readings"]),
    "upload_run_match": (runs.stream_upload_run_match, ["uploads", "load_runs"]),
}

# Options accepted by some of the streaming jobs: name -> (type, help text).
STREAM_OPTIONS = {
    "state_partitions": (
        int,
        "the number of state stores; the checkpoint fixes it for good",
    ),
    "buckets": (
        int,
        "current_orders: the number of hash buckets; the table fixes it for good",
    ),
    "max_disorder": (
        str,
        "upload_run_match: how late a row may come, such as '6 hours'",
    ),
}

# End-to-end plans: every public function defined in these modules.
PLANS = {
    name: plan
    for module in (loading, maintenance, audits, dashboard, live, learning, steps)
    for name, plan in inspect.getmembers(module, inspect.isfunction)
    if plan.__module__ == module.__name__ and not name.startswith("_")
}
