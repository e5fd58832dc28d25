"""Infer the sales column from a field's values when its header is misspelt or in another language."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    desc,
    floor,
    log2,
    lower,
    posexplode,
    regexp_replace,
    row_number,
    sqrt,
    struct,
    trim,
    when,
    xxhash64,
)

from depotlake.functions.numbers import parse_amount
from depotlake.functions.text import is_blank, split_fields
from depotlake.operators.headers import resolve_headers
from depotlake.operators.joins import broadcast_if_small, lookup_join
from depotlake.operators.records import extract_file_records
from depotlake.schema import HEADER_ALIASES, PARTITION_KEYS, SALES_COLUMNS
from depotlake.sources.workspace import materialize

# Minimum similarity (0 to 1) required to match a field to a sales column.
MIN_SIMILARITY = 0.6


def value_pattern(value: Column) -> Column:
    """Hash a value's pattern: its text with each run of digits replaced by 9, plus its magnitude if numeric."""
    magnitude = when(
        value.rlike(r"^ *[+-]?[0-9.,]+ *\z"), floor(log2(F.abs(parse_amount(value))))
    )
    return xxhash64(regexp_replace(lower(trim(value)), "[0-9]+", "9"), magnitude)


def _compute_pattern_shares(
    counts: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    """Compute the relative frequency of each pattern within its group."""
    patterns = counts.groupBy(*keys, "pattern").agg(F.sum("count").alias("count"))
    totals = counts.groupBy(*keys).agg(F.sum("count").alias("total"))
    return lookup_join(patterns, totals, keys).select(
        *keys, "pattern", (col("count") / col("total")).alias(output_col)
    )


def _unmapped_targets() -> Column:
    """Return the sales columns that the load would use but that have no source field in the layout."""
    indexes = col("indexes")
    unmapped = {name: indexes[name].isNull() for name in SALES_COLUMNS}
    unmapped.update(
        {key: unmapped[key] & unmapped["order_date"] for key in PARTITION_KEYS}
    )
    return array_compact(
        array(*[when(is_unmapped, name) for name, is_unmapped in unmapped.items()])
    )


def match_unknown_headers(
    lines: DataFrame,
    layouts: DataFrame,
    file_key: str,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return one row per unrecognised header field, with a ``suggested_target`` inferred from its values.

    Each sales column's distribution of value patterns is learned from the fields mapped to it.
    An unknown field, pooled over all files with the same header, is compared with each distribution using the
    Bhattacharyya coefficient; ``closest_target`` and ``similarity`` describe the best match. That column is
    suggested if it meets ``min_similarity``, is missing from the file, and has no better match in the file.
    This leaves fields such as notes and row numbers unmatched. ``layouts`` should be materialised.
    """
    accepted_layouts = layouts.filter(~col("rejected")).withColumn(
        "layout", xxhash64("names")
    )
    distinct_layouts = materialize(accepted_layouts.dropDuplicates(["layout"]))
    fields = resolve_headers(distinct_layouts, "layout")
    field_keys = ["layout", "field_no"]
    is_unknown = ~col("normal_name").isin(*SALES_COLUMNS, *HEADER_ALIASES)

    files = broadcast_if_small(
        accepted_layouts.select(file_key, "header_no", "separator", "layout")
    )
    counts = (
        extract_file_records(lines, files, file_key)
        .select(
            "layout",
            posexplode(split_fields(col("line_text"), col("separator"))).alias(
                "index", "value"
            ),
        )
        .filter(~is_blank(col("value")))
        .groupBy(
            "layout",
            (col("index") + 1).alias("field_no"),
            value_pattern(col("value")).alias("pattern"),
        )
        .count()
    )
    counts = materialize(
        lookup_join(
            counts,
            fields.select(*field_keys, "target", is_unknown.alias("unknown")),
            field_keys,
        )
    )
    target_distributions = _compute_pattern_shares(
        counts.dropna(subset="target"), ["target"], "learned"
    )
    closest_targets = (
        lookup_join(
            _compute_pattern_shares(counts.filter("unknown"), field_keys, "observed"),
            target_distributions,
            ["pattern"],
        )
        .groupBy(*field_keys, "target")
        .agg(
            F.round(F.sum(sqrt(col("observed") * col("learned"))), 6).alias(
                "similarity"
            )
        )
        .groupBy(*field_keys)
        .agg(
            F.max(struct("similarity", col("target").alias("closest_target"))).alias(
                "best"
            )
        )
        .select(*field_keys, "best.*")
        .join(
            distinct_layouts.select(
                "layout", _unmapped_targets().alias("open_targets")
            ),
            "layout",
        )
    )
    target = col("closest_target")
    field_rank = row_number().over(
        Window.partitionBy("layout", target).orderBy(desc("similarity"), "field_no")
    )
    is_match = (
        (field_rank == 1)
        & (col("similarity") >= min_similarity)
        & array_contains("open_targets", target)
    )
    matches = closest_targets.select(
        *field_keys,
        target,
        "similarity",
        when(is_match, target).alias("suggested_target")
    )

    unknown_fields = (
        resolve_headers(accepted_layouts, file_key)
        .filter(is_unknown)
        .join(accepted_layouts.select(file_key, "layout"), file_key)
    )
    return (
        lookup_join(unknown_fields, matches, field_keys, "left")
        .select(
            file_key,
            "field_no",
            "raw_name",
            "normal_name",
            target,
            "similarity",
            "suggested_target",
        )
        .fillna({"similarity": 0.0})
    )


def apply_matches(layouts: DataFrame, matches: DataFrame, file_key: str) -> DataFrame:
    """Return the layouts of files with a suggested match, updated so that cleaning keeps the suggested fields."""
    suggested_indexes = (
        matches.dropna(subset="suggested_target")
        .groupBy(file_key)
        .pivot("suggested_target", list(SALES_COLUMNS))
        .agg(F.min("field_no") - 1)
    )
    indexes = struct(
        *[coalesce(col("indexes")[name], name).alias(name) for name in SALES_COLUMNS]
    )
    return (
        layouts.join(suggested_indexes, file_key)
        .withColumn("indexes", indexes)
        .select(*layouts.columns)
    )
