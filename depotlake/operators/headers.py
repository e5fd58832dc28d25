"""Map source column names to the canonical sales columns.

The rules come in two forms: for one DataFrame with named columns, and for a table of file headers,
where any number of layouts is resolved in a single query plan.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_prepend,
    array_remove,
    coalesce,
    col,
    lit,
    nullifzero,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from depotlake.functions.text import normal_name, split_fields
from depotlake.schema import HEADER_ALIASES, PARTITION_KEYS, SALES_COLUMNS, SEPARATORS


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip and lowercase column names and replace spaces with underscores. Raises ``ValueError`` on a collision."""
    names = [name.strip().lower().replace(" ", "_") for name in df.columns]
    originals_by_name = defaultdict(list)
    for name, original in zip(names, df.columns):
        originals_by_name[name].append(original)
    collisions = [
        originals
        for name, originals in originals_by_name.items()
        if name and len(originals) > 1
    ]
    if collisions:
        raise ValueError(f"Columns with the same normal name: {collisions}")
    return df.toDF(*names)


def resolve_aliases(
    df: DataFrame, aliases: Mapping[str, str] = HEADER_ALIASES
) -> DataFrame:
    """Rename each alias to its canonical column name, unless that column already exists."""
    return df.withColumnsRenamed(
        {
            alias: canonical
            for alias, canonical in aliases.items()
            if canonical not in df.columns
        }
    )


def _field_index(names: Column, target: str) -> Column:
    """Return the 0-based index of the header field mapped to a sales column, or null."""
    candidate_names = [
        target,
        *[alias for alias, canonical in HEADER_ALIASES.items() if canonical == target],
    ]
    index = (
        coalesce(
            *[nullifzero(array_position(names, name)) for name in candidate_names]
        ).cast("int")
        - 1
    )
    return (
        when(~array_contains(names, "order_date"), index)
        if target in PARTITION_KEYS
        else index
    )


def _find_duplicate_names(names: Column) -> Column:
    """Return the non-empty names that occur more than once. Sorting keeps this fast for wide headers."""
    sorted_names = sort_array(array_remove(names, ""))
    duplicates = zip_with(
        sorted_names,
        array_prepend(sorted_names, ""),
        lambda name, previous: when(name == previous, name),
    )
    return array_distinct(array_compact(duplicates))


def infer_file_layouts(headers: DataFrame, separator: Column | str = ",") -> DataFrame:
    """Add each file's layout, its ``separator`` and column mapping, to its header row.

    ``raw_names`` and ``names`` hold the original and normalized header fields. A file is
    ``rejected`` if it has ``clashing_names``. ``indexes`` is a struct that maps each sales column
    to the index of its source field.
    """
    names = col("names")
    return (
        headers.withColumn("separator", lit(separator))
        .withColumn("raw_names", split_fields(col("header_text"), col("separator")))
        .withColumn("names", transform("raw_names", normal_name))
        .withColumn("clashing_names", _find_duplicate_names(names))
        .withColumns(
            {
                "rejected": size("clashing_names") > 0,
                "indexes": struct(
                    *[_field_index(names, name).alias(name) for name in SALES_COLUMNS]
                ),
            }
        )
    )


def detect_separator(separators: Sequence[str] = SEPARATORS) -> Column:
    """Return the separator that yields the most known column names in ``header_text``, or the first listed on a tie."""

    def score_separator(separator: Column, index: Column) -> Column:
        names = transform(split_fields(col("header_text"), separator), normal_name)
        match_count = size(
            array_intersect(names, lit([*SALES_COLUMNS, *HEADER_ALIASES]))
        )
        return struct(match_count, -index, separator.alias("separator"))

    return array_max(transform(lit(list(separators)), score_separator))["separator"]


def resolve_headers(layouts: DataFrame, file_key: str) -> DataFrame:
    """Return one row per header field, numbered from 1, with the sales column it maps to as ``target``.

    An alias is mapped only if the file lacks the canonical name, and year and month only if it
    lacks a date column. No field of a ``rejected`` file has a target.
    """
    index = col("index")
    target = coalesce(
        *[when(col("indexes")[name] == index, name) for name in SALES_COLUMNS]
    )
    return layouts.select(
        "*", posexplode("raw_names").alias("index", "raw_name")
    ).select(
        file_key,
        (index + 1).alias("field_no"),
        "raw_name",
        normal_name(col("raw_name")).alias("normal_name"),
        when(~col("rejected"), target).alias("target"),
        "rejected",
    )
