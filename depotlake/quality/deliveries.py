"""Data quality checks on raw deliveries: the effect of cleaning on their values, and overlapping orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnan,
    lit,
    struct,
    substring,
    zeroifnull,
)

from depotlake.functions import numbers
from depotlake.functions.dates import parse_date
from depotlake.functions.money import revenue_cents, to_amount
from depotlake.functions.text import is_blank
from depotlake.operators.cleaning import clean_sales
from depotlake.operators.components import connected_components
from depotlake.operators.joins import lookup_join
from depotlake.operators.ordered import with_ordered_window_columns
from depotlake.sources.workspace import materialize

_FIELD_PARSERS = {
    "unit_price": numbers.parse_amount,
    "quantity": numbers.parse_quantity,
    "discount": numbers.parse_discount,
    "total_price": numbers.parse_amount,
    "order_date": parse_date,
}


def cleaning_loss_profile(raw_df: DataFrame) -> DataFrame:
    """Count missing, unreadable, readable, reinterpreted and imputed values per delivery and field.

    A value is reinterpreted if cleaning applies a heuristic to it: stripping a comma, truncating a
    fraction, treating a discount as a percentage or parsing a date as day-first. All fields are counted
    in a single pass, and only the aggregates are unpivoted into rows.
    """
    parsed = {name: col(f"{name}_value") for name in _FIELD_PARSERS}
    is_reinterpreted = {
        "unit_price": col("unit_price").contains(","),
        "quantity": col("quantity").contains("."),
        "discount": (parsed["discount"] > 1) & ~isnan(parsed["discount"]),
        "total_price": col("total_price").contains(","),
        "order_date": substring("order_date", 3, 1).isin("/", "-"),
    }
    computed_total = numbers.line_total(
        parsed["unit_price"], parsed["quantity"], parsed["discount"]
    )
    is_imputed = {
        "total_price": parsed["total_price"].isNull() & computed_total.isNotNull()
    }
    profiles = [
        struct(
            lit(name).alias("field_name"),
            count_if(is_blank(col(name))).alias("missing"),
            count_if(~is_blank(col(name)) & parsed[name].isNull()).alias("unreadable"),
            count(parsed[name]).alias("readable"),
            count_if(parsed[name].isNotNull() & is_reinterpreted[name]).alias(
                "reinterpreted"
            ),
            count_if(is_imputed.get(name, lit(False))).alias("imputed"),
        )
        for name in _FIELD_PARSERS
    ]
    return (
        raw_df.withColumns(
            {
                f"{name}_value": parser(col(name))
                for name, parser in _FIELD_PARSERS.items()
            }
        )
        .groupBy("delivery_id")
        .agg(array(*profiles).alias("profiles"))
        .select("delivery_id", inline("profiles"))
    )


def overlapping_delivery_groups(raw_df: DataFrame) -> DataFrame:
    """Group deliveries that share orders, directly or transitively, and so must be reloaded together.

    Returns one row per delivery. ``group_id`` is the smallest delivery id in its group, and
    ``shared_orders`` counts its orders that also appear in another delivery.

    Each delivery of an order gets an edge only to that order's first delivery, which yields the same
    connected components as linking all pairs.
    """
    order_deliveries = raw_df.select("order_id", "delivery_id").dropna().distinct()
    resent_orders = (
        order_deliveries.groupBy("order_id")
        .agg(
            F.min("delivery_id").alias("first_delivery"), count("*").alias("deliveries")
        )
        .filter(col("deliveries") > 1)
    )
    edges = materialize(
        lookup_join(order_deliveries, resent_orders, ["order_id"])
        .groupBy("delivery_id", "first_delivery")
        .count()
    )
    components = connected_components(edges.drop("count")).withColumnRenamed(
        "node", "delivery_id"
    )
    deliveries = materialize(
        raw_df.groupBy("delivery_id")
        .agg(count("*").alias("lines"))
        .join(
            edges.groupBy("delivery_id").agg(F.sum("count").alias("shared")),
            "delivery_id",
            "left",
        )
        .join(components, "delivery_id", "left")
        .withColumn("group_id", coalesce("root", "delivery_id"))
    )
    group_totals = deliveries.groupBy("group_id").agg(
        count("*").alias("group_deliveries"), F.sum("lines").alias("group_lines")
    )
    return lookup_join(deliveries, group_totals, ["group_id"]).select(
        "delivery_id",
        "group_id",
        "group_deliveries",
        "group_lines",
        zeroifnull("shared").alias("shared_orders"),
    )


def resent_order_changes(raw_df: DataFrame) -> DataFrame:
    """Compute the change in line count and revenue between consecutive deliveries of each resent order.

    This shows what an upsert by order would change. Deliveries are sorted by the latest ``received_at``
    of the order's lines in each, then by delivery id.
    """
    version_summary = struct(
        "delivery_id", count("*").alias("lines"), revenue_cents().alias("cents")
    )
    order_versions = (
        clean_sales(
            raw_df.dropna(subset="order_id"), keep=["delivery_id", "received_at"]
        )
        .groupBy("order_id", "delivery_id")
        .agg(F.max("received_at").alias("received_at"), version_summary.alias("new"))
    )
    return (
        with_ordered_window_columns(
            order_versions,
            ["order_id"],
            ["received_at", "delivery_id"],
            previous={"old": "new"},
        )
        .dropna(subset="old")
        .select(
            "order_id",
            "delivery_id",
            col("old.delivery_id").alias("previous_delivery_id"),
            (col("new.lines") - col("old.lines")).alias("lines_change"),
            to_amount(col("new.cents") - col("old.cents")).alias("revenue_change"),
        )
    )
