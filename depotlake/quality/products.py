"""Map product names, regions and other labels to a canonical spelling."""

import hashlib
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    length,
    pandas_udf,
    regexp_replace,
    sequence,
    struct,
    trim,
    when,
)

from depotlake.operators.joins import lookup_join
from depotlake.operators.ordered import with_row_numbers
from depotlake.sources.workspace import materialize

# How many times more frequent a name must be to count as the correct spelling of a similar name.
TYPO_WEIGHT_RATIO = 20


def normalize_label(label: Column) -> Column:
    """Normalize a label to lowercase Unicode NFKC, trimming and collapsing whitespace."""

    # Spark has no built-in Unicode normalization. The UDF is nested so executors need not import this module.
    @pandas_udf("string")
    def to_lowercase_nfkc(labels: pd.Series) -> pd.Series:
        return labels.str.normalize("NFKC").str.lower()

    return trim(regexp_replace(to_lowercase_nfkc(label), r"\s+", " "))


def find_label_variants(sales: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Map each variant ``label`` to its canonical spelling (``usual``), per ``column_name``.

    The canonical spelling is the most frequent label with the same ``normalize_label`` result, with ties
    broken lexicographically. All columns are counted in one pass, and only distinct values are normalized.
    """
    label_counts = (
        sales.unpivot([], list(columns), "column_name", "label")
        .dropna()
        .groupBy("column_name", "label")
        .count()
    )
    spellings = materialize(
        label_counts.withColumn("form", normalize_label(col("label")))
    )
    most_frequent_label = F.min(struct(-col("count"), "label"))["label"]
    canonical_labels = spellings.groupBy("column_name", "form").agg(
        most_frequent_label.alias("usual")
    )
    variants = lookup_join(spellings, canonical_labels, ["column_name", "form"]).where(
        col("label") != col("usual")
    )
    return variants.select("column_name", "label", "usual")


def _with_edit_keys(normalized_names: DataFrame) -> DataFrame:
    """Explode each normalized name into one row per edit position, with a join ``key`` hashing its prefix and suffix.

    An edit position is a character or an insertion point. Two different names share a key if and only
    if they contain the same digits and are one insertion, deletion or substitution apart.
    """

    # Incremental hashing takes one update per character. Spark's hash functions would rescan a long
    # name for every position.
    def compute_prefix_hashes(text: str, seed: str) -> list[bytes]:
        hasher = hashlib.blake2s(seed.encode(), digest_size=12)
        hashes = [hasher.digest()]
        for character in text:
            hasher.update(character.encode())
            hashes.append(hasher.digest())
        return hashes

    def build_edit_keys(name: str, digits: str) -> list[bytes]:
        prefix_hashes = compute_prefix_hashes(name, f"{digits}\n")
        suffix_hashes = compute_prefix_hashes(name[::-1], "")[::-1]
        return [
            prefix + suffix
            for prefix, suffix in [
                *zip(prefix_hashes, suffix_hashes),
                *zip(prefix_hashes, suffix_hashes[1:]),
            ]
        ]

    @pandas_udf("array<binary>")
    def edit_keys_udf(names: pd.Series, digits: pd.Series) -> pd.Series:
        return pd.Series(map(build_edit_keys, names, digits), dtype=object)

    return normalized_names.select(
        "rank", "weight", explode(edit_keys_udf("form", "digits")).alias("key")
    )


def _find_typo_targets(normalized_names: DataFrame, weight_ratio: int) -> DataFrame:
    """Map each misspelled name's ``rank`` to the ``target_rank`` of the most frequent name at edit distance 1.

    Only the most frequent name per key can be a target, so aggregating by key avoids a pairwise join of
    similar names. Names with no candidate match of similar length are pruned before keys are generated.
    """
    candidate_length = explode(sequence(length("form") - 1, length("form") + 1)).alias(
        "length"
    )
    weight_bounds = (
        normalized_names.select("digits", "weight", candidate_length)
        .groupBy("digits", "length")
        .agg(F.min("weight").alias("lightest"), F.max("weight").alias("heaviest"))
    )
    names_with_bounds = lookup_join(
        normalized_names.withColumn("length", length("form")),
        weight_bounds,
        ["digits", "length"],
    )
    typo_keys = _with_edit_keys(
        names_with_bounds.where(col("weight") * weight_ratio <= col("heaviest"))
    )
    target_keys = _with_edit_keys(
        names_with_bounds.where(col("weight") >= col("lightest") * weight_ratio)
    )
    best_targets = target_keys.groupBy("key").agg(
        F.min("rank").alias("best_rank"), F.max("weight").alias("best_weight")
    )
    return (
        lookup_join(typo_keys, best_targets, ["key"])
        .where(col("best_weight") >= col("weight") * weight_ratio)
        .groupBy("rank")
        .agg(F.min("best_rank").alias("target_rank"))
    )


def unify_product_names(
    sales: DataFrame, weight_ratio: int = TYPO_WEIGHT_RATIO
) -> DataFrame:
    """Map every stored product name to a ``canonical_product``, the most frequent spelling of the correct name.

    ``match_kind`` is ``same``, ``variant`` for differences in case, whitespace or Unicode form, or ``typo``
    for a name at edit distance 1 from one with at least ``weight_ratio`` times as many lines. Digits must
    match, so pack sizes are never merged. Corrections are not transitive, and ties are broken lexicographically.
    """
    product_counts = (
        sales.dropna(subset="product").groupBy("product").agg(count("*").alias("lines"))
    )
    spellings = materialize(
        product_counts.withColumn("form", normalize_label(col("product")))
    )
    normalized_names = spellings.groupBy("form").agg(
        F.sum("lines").alias("weight"),
        (-F.sum("lines")).alias("lightness"),
        F.min(struct(-col("lines"), "product"))["product"].alias("usual"),
        regexp_replace("form", "[^0-9]+", "").alias("digits"),
    )
    normalized_names = materialize(
        with_row_numbers(normalized_names, [], ["lightness", "form"], "rank")
    )
    corrections = lookup_join(
        _find_typo_targets(normalized_names, weight_ratio),
        normalized_names.select(
            col("rank").alias("target_rank"), col("usual").alias("corrected")
        ),
        ["target_rank"],
    )
    match_kind = when(isnotnull("corrected"), "typo").when(
        col("usual") == col("product"), "same"
    )
    return lookup_join(
        spellings, normalized_names.join(corrections, "rank", "left"), ["form"]
    ).select(
        "product",
        "lines",
        coalesce("corrected", "usual").alias("canonical_product"),
        match_kind.otherwise("variant").alias("match_kind"),
    )
