"""Exact frequent itemset mining for baskets of any size.

``basket_items`` has one row per ``basket`` and numeric ``item`` id. The algorithms are most efficient
when rarer items have lower ids.
"""

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    create_map,
    element_at,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    xxhash64,
)

from depotlake.operators.joins import lookup_join, prepare_lookup_table
from depotlake.sources.workspace import (
    materialize,
    temp_directory,
    materialize_to_table,
)

# Approximate dimensions of the binary matrix tiles used to count pairs in wide baskets.
TILE_BASKETS = 1024
TILE_ITEMS = 512

# Exclusive upper bound on the number of wide baskets probed for each item of a pair.
MAX_PROBES = 5


def _count_in_narrow_baskets(basket_items: DataFrame) -> DataFrame:
    """Count pair co-occurrences, with partial aggregation before the pairs are shuffled."""
    items = col("items")
    return (
        basket_items.groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("items"))
        .select(items, posexplode(items).alias("index", "a"))
        .select(
            "a", explode(F.slice(items, col("index") + 2, F.size(items))).alias("b")
        )
        .groupBy("a", "b")
        .count()
    )


def _count_by_matrix(basket_items: DataFrame, basket_count: int) -> DataFrame:
    """Count pair co-occurrences by tiled multiplication of the basket-item matrix with its transpose."""

    # Nested so that executors do not need to import this package.
    def multiply_tile(key: tuple, tile: pd.DataFrame) -> pd.DataFrame:
        _, low_block, high_block = key
        row_indices, basket_ids = pd.factorize(tile["basket"])
        items, first_indices, column_indices = np.unique(
            tile["item"], return_index=True, return_inverse=True
        )
        incidence = np.zeros((len(basket_ids), len(items)), np.float32)
        incidence[row_indices, column_indices] = 1
        low_mask = tile["block"].to_numpy()[first_indices] == low_block
        high_mask = tile["block"].to_numpy()[first_indices] == high_block
        pair_counts = incidence[:, low_mask].T @ incidence[:, high_mask]
        i, j = np.nonzero(
            pair_counts * (items[low_mask, None] < items[None, high_mask])
        )
        return pd.DataFrame(
            {
                "a": items[low_mask][i],
                "b": items[high_mask][j],
                "count": pair_counts[i, j].astype(np.int64),
            }
        )

    with_blocks = basket_items.withColumn("block", floor(col("item") / TILE_ITEMS))
    basket_blocks = with_blocks.select("basket", col("block").alias("other")).distinct()
    tile_keys = {
        "shard": pmod(xxhash64("basket"), lit(math.ceil(basket_count / TILE_BASKETS))),
        "low": least("block", "other"),
        "high": greatest("block", "other"),
    }
    tiled = lookup_join(with_blocks, basket_blocks, ["basket"]).withColumns(tile_keys)
    return tiled.groupBy(*tile_keys).applyInPandas(
        multiply_tile, "a bigint, b bigint, count bigint"
    )


def _count_by_probing(
    pairs: DataFrame, rare_basket_items: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Count co-occurrences of known pairs by probing the few baskets that contain each pair's rare item."""
    directed_pairs = pairs.select(
        "a", "b", explode(create_map("a", "b", "b", "a")).alias("item", "partner")
    )
    probes = lookup_join(directed_pairs, rare_basket_items, ["item"])
    partners = basket_items.select("basket", col("item").alias("partner"))
    matches = lookup_join(probes, partners, ["basket", "partner"], "left_semi")
    return matches.groupBy("a", "b").agg(count_distinct("basket").alias("count"))


def find_frequent_pairs(
    narrow: DataFrame, wide: DataFrame, min_baskets: int
) -> DataFrame:
    """Return item pairs ``a < b`` found in at least ``min_baskets`` baskets, with the support count as ``baskets``.

    ``narrow`` baskets are expanded into pairs directly, so the caller must bound their size.
    ``wide`` baskets are never expanded into pairs. Items that occur in several of them are counted by
    matrix multiplication. Any other item can only reach the threshold in a pair that also occurs in
    a narrow basket, so only those pairs are probed.
    """
    counts = _count_in_narrow_baskets(narrow)
    wide = materialize(wide)
    if wide_basket_count := wide.select("basket").distinct().count():
        narrow_counts = materialize(counts)
        common_items = (
            wide.groupBy("item")
            .count()
            .where(col("count") >= min(min_baskets, MAX_PROBES))
        )
        matrix_counts = _count_by_matrix(
            lookup_join(wide, common_items, ["item"], "left_semi"), wide_basket_count
        )
        probe_counts = _count_by_probing(
            narrow_counts, lookup_join(wide, common_items, ["item"], "left_anti"), wide
        )
        counts = narrow_counts.union(matrix_counts).union(probe_counts)
    return (
        counts.groupBy("a", "b")
        .agg(F.sum("count").alias("baskets"))
        .where(col("baskets") >= min_baskets)
    )


def _split_last_item(itemsets: DataFrame) -> DataFrame:
    """Split each itemset into its prefix ``items`` and its last ``item``."""
    return itemsets.select(
        F.slice("items", 1, F.size("items") - 1).alias("items"),
        element_at("items", -1).alias("item"),
    )


def _generate_candidates(frequent_itemsets: DataFrame, size: int) -> DataFrame:
    """Generate Apriori candidates: itemsets of ``size + 1`` items whose subsets of ``size`` items are all frequent."""
    first_and_rest = frequent_itemsets.select(
        col("items")[0].alias("first"), F.slice("items", 2, size - 1).alias("items")
    )
    joined = lookup_join(first_and_rest, _split_last_item(frequent_itemsets), ["items"])
    candidates = joined.select(
        concat(array("first"), "items", array("item")).alias("items")
    )
    for omitted_index in range(1, size):
        subsets = candidates.withColumn(
            "subset", array_remove("items", col("items")[omitted_index])
        )
        candidates = lookup_join(
            subsets,
            frequent_itemsets.select(col("items").alias("subset")),
            ["subset"],
            "left_semi",
        ).drop("subset")
    return candidates


def _extend_occurrences(
    occurrences: DataFrame, itemsets: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Return ``basket, items`` for every occurrence of ``itemsets``, given the occurrences of their prefixes."""
    probes = lookup_join(
        occurrences, prepare_lookup_table(_split_last_item(itemsets)), ["items"]
    )
    matches = lookup_join(probes, basket_items, ["basket", "item"], "left_semi")
    return matches.select("basket", array_append("items", col("item")).alias("items"))


def find_frequent_itemsets(
    basket_items: DataFrame, pairs: DataFrame, min_baskets: int
) -> DataFrame:
    """Return ``pairs`` and all larger itemsets found in at least ``min_baskets`` baskets, as ``items, baskets``.

    ``pairs`` is the materialized result of ``find_frequent_pairs``. Each iteration extends the previous
    frequent itemsets by one item and counts the candidates with joins on basket and item. Baskets are never
    collected into a single row, so even the widest is distributed across tasks. Spark's FP-growth is not used:
    its trees are as deep as the widest basket, and a basket of a thousand items crashes the executor.
    """
    frequent_levels = [pairs.select(array("a", "b").alias("items"), "baskets")]
    with temp_directory(basket_items.sparkSession) as temp_dir:
        candidates = materialize_to_table(
            _generate_candidates(frequent_levels[0], 2), temp_dir
        )
        candidate_items = prepare_lookup_table(
            candidates.select(explode("items").alias("item")).distinct()
        )
        basket_items = materialize_to_table(
            lookup_join(
                basket_items.select("basket", "item"),
                candidate_items,
                ["item"],
                "left_semi",
            ),
            temp_dir,
        )
        # Pairs are already counted, so only look up those that are a prefix of a candidate.
        prefixes = _split_last_item(candidates).select("items").distinct()
        occurrences = _extend_occurrences(
            basket_items.select("basket", array("item").alias("items")),
            prefixes,
            basket_items,
        )
        while not candidates.isEmpty():
            occurrences = materialize_to_table(
                _extend_occurrences(occurrences, candidates, basket_items), temp_dir
            )
            support_counts = occurrences.groupBy("items").agg(
                count("*").alias("baskets")
            )
            frequent_levels.append(
                materialize_to_table(
                    support_counts.where(col("baskets") >= min_baskets)
                )
            )
            candidates = materialize_to_table(
                _generate_candidates(frequent_levels[-1], len(frequent_levels) + 1),
                temp_dir,
            )
    return reduce(DataFrame.union, frequent_levels)
