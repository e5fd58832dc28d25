"""Infer each file's date and number formats so that a single load can ingest files from all senders.

A standard load quarantines month-first dates or swaps their day and month, and parses ``1,75`` as 175.
Here a file's dialect is inferred from all of its records. Only the counts are shuffled, so a file of any
size is processed in parallel. ``records`` arguments are the output of ``split_file_records``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from depotlake.functions.dates import parse_date
from depotlake.operators.joins import lookup_join, prepare_lookup_table
from depotlake.quality.amounts import normalize_decimal_separators, uses_decimal_commas
from depotlake.quality.dates import (
    DAY_FIRST_SLASH_FORMAT,
    MONTH_FIRST_SLASH_FORMAT,
    UNAMBIGUOUS_FORMATS,
    extract_date_text,
)

# Output date format of ``normalize_dialects``.
ISO_FORMAT = "yyyy-MM-dd"


def _with_slash_date_candidates(records: DataFrame) -> DataFrame:
    """Parse slash dates in both orders into ``day_month`` and ``month_day``, each null if the date is invalid."""
    date_text = col("day_text")
    return records.withColumn(
        "day_text", extract_date_text(col("order_date"))
    ).withColumns(
        {
            "day_month": parse_date(date_text, [DAY_FIRST_SLASH_FORMAT]),
            "month_day": parse_date(date_text, [MONTH_FIRST_SLASH_FORMAT]),
        }
    )


def infer_file_dialects(records: DataFrame, file_key: str) -> DataFrame:
    """Return the record count, ``separator``, ``date_order`` and ``decimal_comma`` flag for each file with records.

    ``date_order`` is ``month_first`` or ``day_first``, whichever parses more of the file's slash dates,
    or null on a tie.
    """
    month_first_margin = count("month_day") - count("day_month")
    return (
        _with_slash_date_candidates(records)
        .groupBy(file_key, "separator")
        .agg(
            count("*").alias("records"),
            when(month_first_margin > 0, "month_first")
            .when(month_first_margin < 0, "day_first")
            .alias("date_order"),
            uses_decimal_commas("totalprice"),
        )
    )


def normalize_dialects(records: DataFrame, file_key: str) -> DataFrame:
    """Normalize each file's numbers to use a decimal point and its dates to ``ISO_FORMAT`` before cleaning.

    Unambiguous dates are parsed directly. Ambiguous ones, such as ``3/7/2025``, are resolved using the
    file's ``date_order``. Values that cannot be resolved are left unchanged.
    """
    dialects = prepare_lookup_table(
        infer_file_dialects(records, file_key).select(
            file_key, "date_order", "decimal_comma"
        )
    )
    earliest_candidate = least("day_month", "month_day")
    slash_date = (
        when(
            earliest_candidate == greatest("day_month", "month_day"), earliest_candidate
        )
        .when(col("date_order") == "month_first", col("month_day"))
        .when(col("date_order") == "day_first", col("day_month"))
    )
    resolved_date = coalesce(
        slash_date, parse_date(col("day_text"), UNAMBIGUOUS_FORMATS)
    )
    normalized_records = normalize_decimal_separators(
        _with_slash_date_candidates(lookup_join(records, dialects, [file_key])),
        "totalprice",
    )
    return normalized_records.withColumn(
        "order_date", coalesce(resolved_date.cast("string"), "order_date")
    ).select(*records.columns)
