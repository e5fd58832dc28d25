"""Strict date parsing, and timestamp arithmetic that is independent of the session time zone."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    day,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    regexp_replace,
    timestamp_micros,
    when,
    year,
)

from depotlake.functions.text import is_blank
from depotlake.schema import DATE_FORMATS

# Regex pattern for each supported date format field.
_FIELD_PATTERNS = {
    "yyyy": "[0-9]{4}",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
}


def _date_format_to_regex(date_format: str, year_lookahead: str = "") -> str:
    """Convert a date format to an anchored regex with one capture group per field."""
    fields = re.findall(r"y+|M+|d+|[A-Za-z]", date_format)
    if not set(fields) <= set(_FIELD_PATTERNS) or sorted(
        field[0] for field in fields
    ) != ["M", "d", "y"]:
        raise ValueError(
            f"Date format {date_format!r} must hold yyyy, MM or M, dd or d, and no other letters"
        )
    patterns = {**_FIELD_PATTERNS, "yyyy": year_lookahead + _FIELD_PATTERNS["yyyy"]}
    return (
        "^"
        + re.sub(
            r"y+|M+|d+", lambda match: f"({patterns[match[0]]})", re.escape(date_format)
        )
        + r"\z"
    )


def _parse_with_format(text: Column, date_format: str) -> Column:
    pattern = _date_format_to_regex(date_format, "(?!0000)")
    field_order = [field[0] for field in re.findall("y+|M+|d+", date_format)]
    iso_replacement = "-".join(f"${field_order.index(field) + 1}" for field in "yMd")
    iso_text = (
        text
        if re.fullmatch("y+-M+-d+", date_format)
        else regexp_replace(text, pattern, iso_replacement)
    )
    return when(text.rlike(pattern), iso_text.try_cast("date"))


def parse_date(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse the full string with the first format that yields a valid date in years 1 to 9999, or return null.

    Fields are rearranged into ISO order and cast. This avoids Spark's format parser, which incurs an exception
    on every mismatch and whose strictness depends on the session's time parser policy.
    """
    return coalesce(*[_parse_with_format(text, date_format) for date_format in formats])


def undated_reason(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Classify a date parsing failure as ``missing``, ``impossible`` (such as 31/02/2025) or ``other_format``."""
    matches_format = text.rlike("|".join(_date_format_to_regex(f) for f in formats))
    return (
        when(is_blank(text), "missing")
        .when(matches_format, "impossible")
        .otherwise("other_format")
    )


def month_number(moment: Column) -> Column:
    """Return the year and month of a date or timestamp as a yyyyMM integer, such as 202505."""
    return year(moment) * 100 + month(moment)


def hour_start(moment: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    parts = (year(moment), month(moment), day(moment), hour(moment))
    return make_timestamp_ntz(*parts, lit(0), lit(0))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds between two ``timestamp_ntz`` values as a decimal."""
    return (end - start).cast("decimal(18,6)")


def event_time(moment: Column) -> Column:
    """Convert a ``timestamp_ntz`` to a shifted event time for watermarking; only differences are meaningful.

    Spark's initial watermark is the Unix epoch, which would drop all rows at or before it. To avoid this,
    time is measured from 0000-12-31 instead.
    """
    origin = lit("0000-12-31").cast("timestamp_ntz")
    return timestamp_micros((seconds_between(origin, moment) * 1_000_000).cast("long"))
