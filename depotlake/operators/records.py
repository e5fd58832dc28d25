"""Split the lines of multiple CSV files into headers and records.

``lines_df`` has a file identifier column (``file_key``), ``line_no`` and ``line_text``. Headers are
located by a hash aggregation of line numbers, which avoids sorting text or moving a whole file to one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_repeat,
    coalesce,
    col,
    concat,
    lit,
    nullif,
    regexp_replace,
    rtrim,
    size,
    struct,
    transform,
    when,
)

from depotlake.functions.text import BYTE_ORDER_MARK, is_blank, split_fields
from depotlake.operators.joins import lookup_join, prepare_lookup_table


def get_header_bounds(lines_df: DataFrame, file_key: str) -> DataFrame:
    """Return the numbers of each file's first line (``first_no``) and first line with content (``plain_no``).

    ``plain_no`` ignores lines with only a byte-order mark (BOM), which are blank only at the start of a file.
    """
    line_text = col("line_text")
    has_content = ~is_blank(line_text) & (rtrim(line_text) != BYTE_ORDER_MARK)
    bound_aggs = F.min("line_no").alias("first_no"), F.min(
        when(has_content, col("line_no"))
    ).alias("plain_no")
    return lines_df.groupBy(file_key).agg(*bound_aggs)


def extract_file_headers(lines_df: DataFrame, file_key: str) -> DataFrame:
    """Return each file's first non-blank line as ``header_no`` and ``header_text``, without the file's leading BOM."""
    line_no = col("line_no")
    line_text = col("line_text")
    candidates_df = lookup_join(
        lines_df,
        prepare_lookup_table(get_header_bounds(lines_df, file_key)),
        [file_key],
    )
    text_without_bom = when(
        line_no == col("first_no"), regexp_replace(line_text, f"^{BYTE_ORDER_MARK}", "")
    ).otherwise(line_text)
    header_struct = struct(
        line_no.alias("header_no"), text_without_bom.alias("header_text")
    )
    non_blank_df = candidates_df.filter(
        (line_no <= coalesce("plain_no", line_no)) & ~is_blank(text_without_bom)
    )
    return (
        non_blank_df.groupBy(file_key)
        .agg(F.min(header_struct).alias("first"))
        .select(file_key, "first.*")
    )


def extract_file_records(
    lines_df: DataFrame, headers_df: DataFrame, file_key: str
) -> DataFrame:
    """Return the non-blank lines after each file's ``header_no``, joined with ``headers_df``."""
    non_blank_df = lines_df.filter(~is_blank(col("line_text")))
    return lookup_join(non_blank_df, headers_df, [file_key]).filter(
        col("line_no") > col("header_no")
    )


def csv_scan(lines_df: DataFrame, file_key: str) -> DataFrame:
    """Parse headers and records into string arrays (``fields``), padded or truncated to the file's header width.

    Blank lines are skipped, whitespace is preserved and empty fields become null. A repeated header
    is treated as a regular record.
    """
    headers_df = extract_file_headers(lines_df, file_key).withColumn(
        "width", size(split_fields(col("header_text")))
    )
    is_header = col("line_no") == col("header_no")
    line_text = when(is_header, col("header_text")).otherwise(col("line_text"))
    raw_fields = col("found")
    padded_fields = concat(raw_fields, array_repeat(lit(""), "width"))
    normalized_fields = transform(
        F.slice(padded_fields, 1, "width"), lambda field: nullif(field, lit(""))
    )
    is_complete = (size(raw_fields) == col("width")) & ~array_contains(raw_fields, "")
    fields = when(is_complete, raw_fields).otherwise(normalized_fields)
    return (
        lookup_join(
            lines_df.filter(~is_blank(col("line_text"))),
            prepare_lookup_table(headers_df),
            [file_key],
        )
        .filter(col("line_no") >= col("header_no"))
        .withColumn("found", split_fields(line_text))
        .select(
            file_key, "line_no", is_header.alias("is_header"), fields.alias("fields")
        )
    )
