"""Dates that the standard formats lose or misread."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    isnotnull,
    regexp_extract,
    size,
    when,
)

from depotlake.functions.dates import parse_date
from depotlake.operators.joins import lookup_join, prepare_lookup_table
from depotlake.schema import DATE_FORMATS

DAY_FIRST_SLASH_FORMAT = "d/M/yyyy"
MONTH_FIRST_SLASH_FORMAT = "M/d/yyyy"

# Fallback formats for reparsing undated rows. Only the two slash formats can parse the same string differently.
UNAMBIGUOUS_FORMATS = ("yyyy-M-d", "yyyy/M/d", "yyyyMMdd", "d.M.yyyy", "d-M-yyyy")
RECOVERY_FORMATS = (
    *UNAMBIGUOUS_FORMATS,
    DAY_FIRST_SLASH_FORMAT,
    MONTH_FIRST_SLASH_FORMAT,
)

# Formats for month-first senders. Month-first must replace the default slash format: if it were only
# a fallback, 10/11/2024 would still parse with day and month swapped.
MONTH_FIRST_FORMATS = tuple(
    MONTH_FIRST_SLASH_FORMAT if "/" in date_format else date_format
    for date_format in DATE_FORMATS
)


def extract_date_text(text: Column) -> Column:
    """Extract the date part of a string, dropping surrounding spaces and any time component."""
    return regexp_extract(text, "^ *([^ T]*)", 1)


def parse_candidate_dates(
    text: Column, formats: Sequence[str] = RECOVERY_FORMATS
) -> Column:
    """Parse the date part of ``text`` with each format and return an array of the distinct valid dates."""
    date_text = extract_date_text(text)
    return array_distinct(
        array_compact(array(*[parse_date(date_text, [fmt]) for fmt in formats]))
    )


def classify_date_recovery(
    df: DataFrame, formats: Sequence[str] = RECOVERY_FORMATS
) -> DataFrame:
    """Classify stored rows that were ingested without a date as ``recovered``, ``ambiguous`` or ``unreadable``."""
    outcome = (
        when(isnotnull("order_date"), "recovered")
        .when(
            size(parse_candidate_dates(col("raw_order_date"), formats)) > 1, "ambiguous"
        )
        .otherwise("unreadable")
    )
    return df.dropna(subset="reason").withColumn("outcome", outcome)


def uses_month_first() -> Column:
    """Return an aggregate over raw lines that is true if more slash dates parse as month/day than as day/month."""
    month_first_count, day_first_count = (
        count(parse_date(col("order_date"), [fmt]))
        for fmt in (MONTH_FIRST_SLASH_FORMAT, DAY_FIRST_SLASH_FORMAT)
    )
    return (month_first_count > day_first_count).alias("month_first")


def detect_date_order(raw_df: DataFrame) -> DataFrame:
    """Parse each line's date using the day/month order inferred for its delivery, avoiding swapped or null dates.

    In a ``month_first`` delivery, slash dates are parsed only as month/day, with or without zero padding.
    ``default_date`` is the date a standard load would have produced.
    """
    raw_date = col("order_date")
    month_first_deliveries = (
        raw_df.filter(raw_date.contains("/"))
        .groupBy("delivery_id")
        .agg(uses_month_first())
        .filter("month_first")
    )
    order_date = when(
        col("month_first"), parse_date(raw_date, MONTH_FIRST_FORMATS)
    ).otherwise(col("default_date"))
    return (
        lookup_join(
            raw_df,
            prepare_lookup_table(month_first_deliveries),
            ["delivery_id"],
            "left",
        )
        .fillna({"month_first": False})
        .withColumn("default_date", parse_date(raw_date))
        .select(
            "line_id",
            "delivery_id",
            "month_first",
            "default_date",
            order_date.alias("order_date"),
        )
    )
