"""Detect and normalize decimal-comma amounts, which a standard load inflates 100x."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, translate, when

from depotlake.functions.numbers import parse_amount
from depotlake.operators.joins import lookup_join, prepare_lookup_table

# The last separator is a decimal separator if one or two digits follow it; a thousands separator is followed by three.
_DECIMAL_COMMA_PATTERN = r"^ *[+-]?[0-9.]*,[0-9]{1,2} *\z"
_DECIMAL_POINT_PATTERN = r"^ *[+-]?[0-9,]*\.[0-9]{1,2} *\z"


def uses_decimal_commas(total_col: str = "total_price") -> Column:
    """Return an aggregate expression that is true if more raw prices and totals use a decimal comma than a point."""
    comma_count, point_count = (
        count_if(col("unit_price").rlike(pattern))
        + count_if(col(total_col).rlike(pattern))
        for pattern in (_DECIMAL_COMMA_PATTERN, _DECIMAL_POINT_PATTERN)
    )
    return (comma_count > point_count).alias("decimal_comma")


def normalize_decimal_separators(
    raw_df: DataFrame, total_col: str = "total_price"
) -> DataFrame:
    """Convert numbers such as ``1.234,5`` to ``1234.5`` in rows flagged with ``decimal_comma``."""

    def normalize_number(text: Column) -> Column:
        return when(
            col("decimal_comma") & text.rlike(_DECIMAL_COMMA_PATTERN),
            translate(text, ",.", "."),
        ).otherwise(text)

    return raw_df.withColumns(
        {
            name: normalize_number(col(name))
            for name in ("unit_price", "discount", total_col)
        }
    )


def detect_decimal_commas(raw_df: DataFrame) -> DataFrame:
    """Parse each line's unit price and supplied total using the decimal separator detected for its delivery.

    ``default_price`` and ``default_total`` hold the values that a standard load would have parsed.
    """
    comma_deliveries_df = (
        raw_df.groupBy("delivery_id").agg(uses_decimal_commas()).filter("decimal_comma")
    )
    price = parse_amount(col("unit_price"))
    total = parse_amount(col("total_price"))
    flagged_df = (
        lookup_join(
            raw_df, prepare_lookup_table(comma_deliveries_df), ["delivery_id"], "left"
        )
        .fillna({"decimal_comma": False})
        .withColumns({"default_price": price, "default_total": total})
    )
    return normalize_decimal_separators(flagged_df).select(
        "line_id",
        "delivery_id",
        "decimal_comma",
        "default_price",
        price.alias("unit_price"),
        "default_total",
        total.alias("total_price"),
    )
