"""Business reports over the sales history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from depotlake.plans.lakes import create_empty_lake
from depotlake.reports import baskets, customers, estimates, revenue
from depotlake.sources.tables import read_table, save_table
from depotlake.sources.workspace import unique_shared_path

REPORT_DATE = date(2025, 7, 1)


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue per category with earlier months."""
    return revenue.monthly_revenue_trend(read_table(spark, data_dir, "sales_history"))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a cube of sales metrics for every combination of the dashboard's filter dimensions."""
    cube_df = revenue.sales_cube(read_table(spark, data_dir, "sales_history"))
    return create_empty_lake(spark).publish("sales_cube", cube_df)


def top_products_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per region and year."""
    return revenue.top_products_by_region(read_table(spark, data_dir, "sales_history"))


def daily_moving_revenue(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 1, 1),
    last_day: date = date(2025, 6, 30),
) -> DataFrame:
    """Build a gap-filled daily revenue series per region, with rolling 7-day and 28-day sums."""
    return revenue.daily_moving_revenue(
        read_table(spark, data_dir, "sales_history"), first_day, last_day
    )


def order_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order counts, sizes and value percentiles per month."""
    return revenue.order_value_distribution(
        read_table(spark, data_dir, "sales_history")
    )


def discount_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of discounts relative to list price."""
    return revenue.discount_cost(read_table(spark, data_dir, "sales_history"))


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each product's year-over-year revenue change into volume and price effects."""
    return revenue.price_volume_bridge(read_table(spark, data_dir, "sales_history"))


def customer_rfm(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for each customer."""
    return customers.customer_rfm(
        read_table(spark, data_dir, "sales_history"), report_date
    )


def customer_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by revenue and assign ABC classes."""
    return customers.customer_revenue_concentration(
        read_table(spark, data_dir, "sales_history")
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of new customers."""
    return customers.cohort_retention(read_table(spark, data_dir, "sales_history"))


def reorder_intervals(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute how often customers reorder products and identify overdue reorders."""
    return customers.reorder_intervals(
        read_table(spark, data_dir, "sales_history"), report_date
    )


def match_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the preceding purchase and identify returns not covered by a purchase."""
    return customers.match_returns(read_table(spark, data_dir, "sales_history"))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a customer sketch per month and region, then use them to estimate active customers at every grain."""
    sketches_df = estimates.build_customer_sketches(
        read_table(spark, data_dir, "sales_history")
    )
    return estimates.approx_active_customers(
        save_table(sketches_df, unique_shared_path(spark, "sketches"))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of order line totals."""
    return estimates.approx_amount_quantiles(
        read_table(spark, data_dir, "sales_history")
    )


def approx_heavy_customer_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent customer-product pairs (heavy hitters) in the order lines."""
    return estimates.approx_heavy_customer_products(
        read_table(spark, data_dir, "sales_history")
    )


def sample_orders(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Save a weighted sample of complete orders, stratified by month, and list the sampled orders."""
    sample_df = estimates.sample_orders(
        read_table(spark, data_dir, "sales_history"), seed=seed
    )
    return estimates.summarize_sample(
        save_table(sample_df, unique_shared_path(spark, "extract"))
    )


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that are bought together, with confidence and lift."""
    return baskets.basket_pairs(read_table(spark, data_dir, "sales_history"))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of any size among products ordered together."""
    return baskets.frequent_baskets(read_table(spark, data_dir, "sales_history"))
