"""Customer reports. Order lines are aggregated per customer first, and ranking is distributed across tasks."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    datediff,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    median,
    months_between,
    trunc,
    when,
)

from depotlake.functions.money import revenue, revenue_cents, to_amount
from depotlake.functions.numbers import ratio
from depotlake.operators.joins import lookup_join, prepare_lookup_table
from depotlake.operators.ordered import with_ordered_window_columns
from depotlake.operators.quantiles import lower_percentile, rank_values
from depotlake.sources.workspace import materialize


def compute_customer_totals(sales: DataFrame, report_date: date) -> DataFrame:
    """Compute ``recency_days``, ``orders`` and ``revenue`` per customer from sales before ``report_date``."""
    return (
        sales.filter(isnotnull("customer_id") & (col("order_date") < report_date))
        .groupBy("customer_id")
        .agg(
            datediff(lit(report_date), F.max("order_date")).alias("recency_days"),
            count_distinct("order_id").alias("orders"),
            revenue(),
        )
    )


def customer_rfm(sales: DataFrame, report_date: date) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and revenue, using sales before ``report_date``.

    A score is 1 plus the number of full quintiles of customers that rank strictly lower, so ties get the
    same score. This equals 1 plus the number of cut points (the lower 20th, 40th, 60th and 80th percentiles)
    that the value exceeds, so scoring only requires collecting twelve cut points.
    """
    customers = materialize(compute_customer_totals(sales, report_date))
    measures = {
        "r_score": -col("recency_days"),
        "f_score": col("orders"),
        "m_score": col("revenue"),
    }
    values = customers.unpivot(
        [],
        [m.cast("double").alias(name) for name, m in measures.items()],
        "score",
        "value",
    )
    cut_points = dict(
        rank_values(values, ["score"], "value")
        .groupBy("score")
        .agg(
            array(*[lower_percentile("value", percent) for percent in (20, 40, 60, 80)])
        )
        .collect()
    )
    return customers.withColumns(
        {
            name: sum(
                (
                    (measure > cut_point).cast("int")
                    for cut_point in cut_points.get(name, [])
                ),
                lit(1),
            )
            for name, measure in measures.items()
        }
    )


def customer_revenue_concentration(sales: DataFrame) -> DataFrame:
    """Rank customers with positive revenue and assign ABC classes by cumulative revenue share.

    Ties are broken by customer ID. A customer is in class A if higher-ranked customers account for less
    than 80% of the total, in B if less than 95%, and in C otherwise.
    """
    customers = (
        sales.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(revenue_cents().alias("cents"))
        .filter(col("cents") > 0)
        .withColumns({"falling": -col("cents"), "one": lit(1)})
    )
    ranked = with_ordered_window_columns(
        customers,
        [],
        ["falling", "customer_id"],
        running={"place": "one", "so_far": "cents"},
        totals={"total": "cents"},
    )
    total = col("total")
    prior_x100 = (col("so_far") - col("cents")) * 100
    return ranked.select(
        "customer_id",
        "place",
        to_amount(col("cents")).alias("revenue"),
        ratio(col("so_far"), total).alias("running_share"),
        when(prior_x100 < total * 80, "A")
        .when(prior_x100 < total * 95, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for each customer cohort.

    A customer's cohort is the month of their first order date. ``retention`` is the share of the cohort
    that ordered ``months_since`` calendar months later. Months with no active customers are omitted.
    """
    cohorts = (
        sales.dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id", trunc("order_date", "month").alias("order_month"))
        .agg(revenue_cents().alias("cents"))
        .withColumn(
            "cohort_month", F.min("order_month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            months_between("order_month", "cohort_month")
            .cast("int")
            .alias("months_since"),
        )
        .agg(count("*").alias("active_customers"), F.sum("cents").alias("cents"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
    )
    return cohorts.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        (col("active_customers") / col("cohort_size")).alias("retention"),
        to_amount(col("cents")).alias("revenue"),
    )


def reorder_intervals(
    sales: DataFrame, report_date: date, min_days: int = 3
) -> DataFrame:
    """Compute reorder intervals for customer-product pairs with purchases on at least ``min_days`` days.

    Only lines before ``report_date`` with a positive quantity are included. A reorder is ``overdue`` after
    more than twice the median gap. The windows and the median operate on one row per purchase day, so
    their size is bounded by the number of calendar days.
    """
    date_window = Window.partitionBy("customer_id", "product").orderBy("order_date")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    gap_days = datediff("order_date", lag("order_date").over(date_window))
    return (
        sales.filter((col("quantity") > 0) & (col("order_date") < report_date))
        .select("customer_id", "product", "order_date")
        .dropna()
        .distinct()
        .withColumns(
            {"gap": gap_days, "purchase_days": count("*").over(unbounded_window)}
        )
        .filter(col("purchase_days") >= min_days)
        .groupBy("customer_id", "product", "purchase_days")
        .agg(
            F.max("order_date").alias("last_date"),
            median("gap").alias("median_gap_days"),
            F.max("gap").alias("max_gap_days"),
        )
        .withColumn(
            "overdue",
            datediff(lit(report_date), "last_date") > col("median_gap_days") * 2,
        )
    )


def match_returns(sales: DataFrame) -> DataFrame:
    """Match daily returns per customer and product to the latest purchase on or before the return date.

    ``finding`` is ``no_purchase`` if there is no match, ``more_than_bought`` if cumulative returns exceed
    cumulative purchases, and ``ok`` otherwise. Only the history of the few pairs with a return is shuffled.
    """
    keys = ["customer_id", "product"]
    quantity = col("quantity").cast("long")
    lines = sales.select(*keys, "order_date", "quantity").dropna()
    pairs_with_returns = prepare_lookup_table(
        lines.filter(quantity < 0).select(*keys).distinct()
    )
    running_window = Window.partitionBy(*keys).orderBy("order_date")
    finding = when(isnull("purchase_date"), "no_purchase").when(
        col("net_units") < 0, "more_than_bought"
    )
    return (
        lookup_join(lines, pairs_with_returns, keys, "left_semi")
        .groupBy(*keys, "order_date")
        .agg(
            F.sum(greatest(quantity, lit(0))).alias("bought"),
            F.sum(quantity).alias("net"),
        )
        .select(
            *keys,
            col("order_date").alias("return_date"),
            (col("bought") - col("net")).alias("returned_units"),
            F.max(when(col("bought") > 0, col("order_date")))
            .over(running_window)
            .alias("purchase_date"),
            F.sum("net").over(running_window).alias("net_units"),
        )
        .filter(col("returned_units") > 0)
        .withColumn("finding", finding.otherwise("ok"))
    )
