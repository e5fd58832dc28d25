"""Models trained on the input tables. Those with a cutoff date return holdout actuals alongside predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from depotlake.models import anomalies, customers, demand, headers, recommendations
from depotlake.operators.cleaning import clean_files
from depotlake.operators.headers import infer_file_layouts
from depotlake.operators.records import extract_file_headers
from depotlake.plans.dashboard import REPORT_DATE
from depotlake.schema import SALES_COLUMNS
from depotlake.sources.tables import read_table
from depotlake.sources.workspace import materialize


def forecast_weekly_demand(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 3, 31)
) -> DataFrame:
    """Return forecast and actual units per product for the eight weeks starting at ``cutoff``, a Monday."""
    return demand.forecast_weekly_demand(
        read_table(spark, data_dir, "sales_history"), cutoff
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand per product and customer type."""
    return demand.price_elasticity(read_table(spark, data_dir, "sales_history"))


def predict_repeat_purchase(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 4, 1)
) -> DataFrame:
    """Predict each customer's probability of ordering again within a quarter."""
    return customers.predict_repeat_purchase(
        read_table(spark, data_dir, "sales_history"), cutoff
    )


def segment_customers(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Group customers into five segments by recency, frequency and revenue."""
    return customers.segment_customers(
        read_table(spark, data_dir, "sales_history"), report_date
    )


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Recommend ten products per customer that they had not purchased before ``cutoff``."""
    return recommendations.recommend_products(
        read_table(spark, data_dir, "sales_history"), cutoff
    )


def detect_revenue_anomalies(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Detect anomalies in daily revenue per region that suggest a faulty load."""
    return anomalies.detect_revenue_anomalies(
        read_table(spark, data_dir, "sales_history"), report_date
    )


def match_unknown_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the uploads' unknown header fields to sales columns based on their values."""
    lines = read_table(spark, data_dir, "upload_lines")
    layouts = materialize(infer_file_layouts(extract_file_headers(lines, "upload_id")))
    return headers.match_unknown_headers(lines, layouts, "upload_id")


def rescue_unknown_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the uploads with foreign-language or misspelled headers using the inferred column mapping."""
    lines = read_table(spark, data_dir, "upload_lines")
    layouts = materialize(infer_file_layouts(extract_file_headers(lines, "upload_id")))
    matches = headers.match_unknown_headers(lines, layouts, "upload_id")
    repaired_layouts = materialize(headers.apply_matches(layouts, matches, "upload_id"))
    return clean_files(lines, repaired_layouts, "upload_id").select(
        "upload_id", *SALES_COLUMNS
    )
