"""Customer and product attributes derived from order lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lag,
    lead,
    row_number,
    struct,
)

from depotlake.operators.joins import lookup_join
from depotlake.operators.ordered import with_ordered_window_columns

CUSTOMER_ATTRIBUTES = ("customer_type", "region")


def customer_attribute_history(sales: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's type and region, without gaps or overlaps.

    Each day uses its most frequent (type, region) pair, with ties broken by the smallest pair. Lines missing
    either attribute are ignored. ``valid_to`` is the next order date with a different pair, or null for the
    current period. The windows run over one row per customer and day, so the number of days bounds their size.
    """
    frequency_sort_key = struct(
        (-col("count")).alias("against"), struct(*CUSTOMER_ATTRIBUTES).alias("state")
    )
    daily_states_df = (
        sales.select("customer_id", "order_date", *CUSTOMER_ATTRIBUTES)
        .dropna()
        .groupBy("customer_id", "order_date", *CUSTOMER_ATTRIBUTES)
        .count()
        .groupBy("customer_id", "order_date")
        .agg(F.min(frequency_sort_key)["state"].alias("state"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    unbounded_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered_df = daily_states_df.withColumns(
        {
            "day_no": row_number().over(customer_window),
            "days": count("*").over(unbounded_window),
            "changed": ~col("state").eqNullSafe(lag("state").over(customer_window)),
        }
    )
    return numbered_df.filter("changed").select(
        "customer_id",
        col("order_date").alias("valid_from"),
        lead("order_date").over(customer_window).alias("valid_to"),
        "state.*",
        (
            coalesce(lead("day_no").over(customer_window), col("days") + 1)
            - col("day_no")
        ).alias("order_days"),
    )


def get_most_frequent_categories(sales: DataFrame) -> DataFrame:
    """Return each product's most frequent category as ``known_category``."""
    return (
        sales.select("product", "category")
        .dropna()
        .groupBy("product", "category")
        .count()
        .groupBy("product")
        .agg(
            F.min(struct(-col("count"), "category"))["category"].alias("known_category")
        )
    )


def _get_customer_snapshots(sales: DataFrame) -> DataFrame:
    """Return each customer's last known type and region as of each load."""
    customer_loads_df = (
        sales.dropna(subset="customer_id")
        .groupBy("customer_id", "loaded_at")
        .agg(*[F.min(name).alias(name) for name in CUSTOMER_ATTRIBUTES])
    )
    previous_columns = {f"earlier_{name}": name for name in CUSTOMER_ATTRIBUTES}
    return with_ordered_window_columns(
        customer_loads_df, ["customer_id"], ["loaded_at"], previous=previous_columns
    ).select(
        "customer_id",
        "loaded_at",
        *[
            coalesce(name, previous_name).alias(f"known_{name}")
            for previous_name, name in previous_columns.items()
        ],
    )


def fill_missing_attributes(sales: DataFrame) -> DataFrame:
    """Return the lines missing a category, customer type or region, imputed from other lines where possible.

    The category is the product's most frequent one. Customer attributes change over time, so they are
    forward-filled from the latest load with a value, up to and including the line's own. Ties are broken by
    the smallest value. ``filled`` counts the imputed values.
    """
    attributes = ("category", *CUSTOMER_ATTRIBUTES)
    incomplete_df = sales.filter(
        isnull("category") | isnull("customer_type") | isnull("region")
    )
    incomplete_df = lookup_join(
        incomplete_df, get_most_frequent_categories(sales), ["product"], "left"
    )
    incomplete_df = lookup_join(
        incomplete_df,
        _get_customer_snapshots(sales),
        ["customer_id", "loaded_at"],
        "left",
    )
    return incomplete_df.select(
        "order_id",
        "customer_id",
        "product",
        "loaded_at",
        *[coalesce(name, f"known_{name}").alias(name) for name in attributes],
        sum(
            (isnull(name) & isnotnull(f"known_{name}")).cast("int")
            for name in attributes
        ).alias("filled"),
    )
