"""Parse raw text into the 13 typed sales columns. Cleaning preserves the row count and never shuffles."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, month, when, year
from pyspark.sql.types import StructType

from depotlake.functions import numbers
from depotlake.functions.dates import parse_date, undated_reason
from depotlake.functions.text import field_at, split_fields
from depotlake.operators.headers import normalize_headers, resolve_aliases
from depotlake.operators.joins import broadcast_if_small
from depotlake.operators.records import extract_file_records
from depotlake.operators.routing import has_partition_keys
from depotlake.schema import (
    DATE_FORMATS,
    NUMBER_COLUMNS,
    PARTITION_KEYS,
    SALES_COLUMNS,
    SALES_SCHEMA,
)

# Metadata for undated rows: the raw date string and the reason it could not be parsed.
UNDATED_METADATA_COLUMNS = ("raw_order_date", "reason")


def _column_or_null(df: DataFrame, name: str) -> Column:
    return col(name) if name in df.columns else lit(None)


def conform_schema(
    df: DataFrame, schema: StructType = SALES_SCHEMA, keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep`` and then the schema's columns in order. Missing columns become typed nulls."""
    return df.select(
        *keep,
        *[
            _column_or_null(df, f.name).try_cast(f.dataType).alias(f.name)
            for f in schema
        ],
    )


def cast_partition_keys(df: DataFrame) -> DataFrame:
    """Cast year and month to integers; missing or invalid values become null."""
    return df.withColumns(
        {key: _column_or_null(df, key).try_cast("int") for key in PARTITION_KEYS}
    )


def derive_year_month(
    df: DataFrame, date_column: str = "order_date", where: Column | bool = True
) -> DataFrame:
    """Derive year and month from a date, even if it is null. Rows not matching ``where`` keep their values."""
    return cast_partition_keys(df).withColumns(
        {
            "year": when(lit(where), year(date_column)).otherwise(col("year")),
            "month": when(lit(where), month(date_column)).otherwise(col("month")),
        }
    )


def _clean_values(
    text_df: DataFrame,
    source_has_column: Callable[[str], Column],
    date_formats: Sequence[str],
) -> DataFrame:
    """Parse the sales columns of ``text_df``. ``source_has_column`` checks whether a row's source has a column."""
    typed_df = text_df.withColumns(
        {
            "unit_price": numbers.parse_amount(col("unit_price")),
            "quantity": numbers.parse_quantity(col("quantity")),
            "discount": numbers.normalize_discount(
                numbers.parse_discount(col("discount"))
            ),
            "totalprice": numbers.parse_amount(col("totalprice")),
            "order_date": parse_date(col("order_date"), date_formats),
            "raw_order_date": col("order_date"),
        }
    )
    total = col("totalprice")
    raw_date = col("raw_order_date")
    is_undated = ~has_partition_keys()
    imputed_total = numbers.impute_total(
        total, col("unit_price"), col("quantity"), col("discount")
    )
    has_all_numeric_columns = reduce(and_, map(source_has_column, NUMBER_COLUMNS))
    return derive_year_month(
        typed_df, where=source_has_column("order_date")
    ).withColumns(
        {
            "totalprice": when(
                has_all_numeric_columns, numbers.round_total(imputed_total)
            ).otherwise(total),
            "raw_order_date": when(is_undated, raw_date),
            "reason": when(is_undated, undated_reason(raw_date, date_formats)),
        }
    )


def clean_sales(
    raw_df: DataFrame,
    date_formats: Sequence[str] = DATE_FORMATS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Clean a batch or stream of order lines that still have their source column names.

    Totals are imputed and rounded only if price, quantity, discount and total columns all exist.
    A date column overrides the source's year and month. ``keep`` lists additional input columns, by their
    normalized names, and any of ``UNDATED_METADATA_COLUMNS``; they come first in the result.
    """
    renamed_df = resolve_aliases(normalize_headers(raw_df))
    text_df = renamed_df.withColumns(
        {
            name: _column_or_null(renamed_df, name).cast("string")
            for name in SALES_COLUMNS
        }
    )
    return conform_schema(
        _clean_values(
            text_df, lambda name: lit(name in renamed_df.columns), date_formats
        ),
        keep=keep,
    )


def field_numbers() -> list[Column]:
    """Return each sales column's 1-based field position in the file layout as ``<column>_no``, or null if unmapped."""
    return [(col("indexes")[name] + 1).alias(f"{name}_no") for name in SALES_COLUMNS]


def split_records(records: DataFrame) -> DataFrame:
    """Add the sales columns as strings, using each record's ``separator`` and ``field_numbers`` columns."""
    split_df = records.withColumn(
        "fields", split_fields(col("line_text"), col("separator"))
    )
    return split_df.withColumns(
        {name: field_at(col("fields"), col(f"{name}_no")) for name in SALES_COLUMNS}
    )


def split_file_records(
    lines: DataFrame, layouts: DataFrame, file_key: str
) -> DataFrame:
    """Apply ``split_records`` to multiple CSV files using each file's stored layout. Rejected files are skipped."""
    accepted_layouts = layouts.filter(~col("rejected")).select(
        file_key, "header_no", "separator", *field_numbers()
    )
    return split_records(
        extract_file_records(lines, broadcast_if_small(accepted_layouts), file_key)
    )


def clean_fields(
    fields_df: DataFrame, file_key: str, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Clean the records returned by ``split_file_records``."""
    cleaned_df = _clean_values(
        fields_df, lambda name: isnotnull(f"{name}_no"), date_formats
    )
    return conform_schema(cleaned_df, keep=[file_key, *UNDATED_METADATA_COLUMNS])


def clean_files(
    lines: DataFrame,
    layouts: DataFrame,
    file_key: str,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Split and clean the records of multiple CSV files at once."""
    return clean_fields(
        split_file_records(lines, layouts, file_key), file_key, date_formats
    )
