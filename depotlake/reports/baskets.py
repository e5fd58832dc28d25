"""Market basket analysis: find products that are bought together.

A basket is the set of distinct products in an order, dated or not. Lines without an order id or a
product are excluded, and duplicate lines and quantities are ignored.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_list,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
)

from depotlake.operators.itemsets import find_frequent_pairs, find_frequent_itemsets
from depotlake.operators.joins import (
    broadcast_if_small,
    lookup_join,
    prepare_lookup_table,
)
from depotlake.sources.workspace import materialize

# Combinations are enumerated directly only for baskets up to this size, which bounds the cost per line.
MAX_NARROW_BASKET_SIZE = 16


@dataclass(frozen=True)
class _Baskets:
    """Basket ``contents`` (one row per ``basket`` and ``product``, with a ``wide`` flag) and the basket ``count``."""

    contents: DataFrame
    count: int


def _build_baskets(sales: DataFrame) -> _Baskets:
    contents = materialize(
        sales.select(col("order_id").alias("basket"), "product").dropna().distinct()
    )
    # Aggregate to one row per wide basket, plus a single null-id row for all narrow baskets.
    wide_basket_id = when(col("count") > MAX_NARROW_BASKET_SIZE, col("basket")).alias(
        "basket"
    )
    basket_counts = materialize(
        contents.groupBy("basket").count().groupBy(wide_basket_id).count()
    )
    wide_baskets = broadcast_if_small(
        basket_counts.select("basket", lit(True).alias("wide"))
    )
    flagged_contents = lookup_join(contents, wide_baskets, ["basket"], "left").fillna(
        {"wide": False}
    )
    return _Baskets(flagged_contents, basket_counts.agg(F.sum("count")).first()[0] or 0)


def _index_frequent_products(baskets: _Baskets, min_baskets: int) -> DataFrame:
    """Assign each product in at least ``min_baskets`` baskets an ``item`` id that increases with its basket count."""
    product_counts = baskets.contents.groupBy("product").agg(
        F.count("*").alias("baskets")
    )
    frequent_products = product_counts.filter(col("baskets") >= min_baskets)
    return prepare_lookup_table(
        frequent_products.orderBy("baskets", "product").withColumn(
            "item", monotonically_increasing_id()
        )
    )


def _count_product_pairs(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    narrow_items = basket_items.filter(~col("wide")).select("basket", "item")
    wide_items = basket_items.filter("wide").select("basket", "item")
    return find_frequent_pairs(narrow_items, wide_items, min_baskets)


def basket_pairs(sales: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_baskets`` baskets, for cross-selling. All counts are exact.

    ``product_a`` is the name that sorts first. ``confidence_ab`` is the fraction of its baskets that also
    contain ``product_b``, and ``confidence_ba`` is the reverse. ``lift`` is the ratio of observed
    co-occurrences to the number expected if the products were independent.
    """
    baskets = _build_baskets(sales)
    products = _index_frequent_products(baskets, min_baskets)
    pairs = _count_product_pairs(
        lookup_join(baskets.contents, products, ["product"]), min_baskets
    )
    for side in ("a", "b"):
        product_lookup = products.select(
            col("item").alias(side), struct("product", "baskets").alias(f"named_{side}")
        )
        pairs = lookup_join(pairs, product_lookup, [side])
    product_a = least("named_a", "named_b")
    product_b = greatest("named_a", "named_b")
    confidence_ab = col("baskets") / product_a["baskets"]
    return pairs.select(
        product_a["product"].alias("product_a"),
        product_b["product"].alias("product_b"),
        "baskets",
        confidence_ab.alias("confidence_ab"),
        (col("baskets") / product_b["baskets"]).alias("confidence_ba"),
        (confidence_ab * baskets.count / product_b["baskets"]).alias("lift"),
    )


def frequent_baskets(
    sales: DataFrame, min_baskets: int = 5, one_in: int = 1000
) -> DataFrame:
    """Find all frequent itemsets of two or more products, as candidates for bundles.

    An itemset must appear in at least ``min_baskets`` baskets and have a support of at least ``1 / one_in``.
    ``products`` holds the sorted, newline-separated names, and ``support`` is the fraction of baskets
    containing them. An itemset is ``maximal`` if it has no frequent superset. Infrequent products are pruned first.
    """
    baskets = _build_baskets(sales)
    min_support_count = max(min_baskets, math.ceil(baskets.count / one_in))
    products = _index_frequent_products(baskets, min_support_count).drop("baskets")
    basket_items = lookup_join(baskets.contents, products, ["product"])
    itemsets = materialize(
        find_frequent_itemsets(
            basket_items,
            materialize(_count_product_pairs(basket_items, min_support_count)),
            min_support_count,
        )
    )

    exploded_itemsets = itemsets.withColumn("item", explode("items"))
    subsets = exploded_itemsets.select(
        array_remove("items", col("item")).alias("items"), lit(True).alias("contained")
    )
    return (
        lookup_join(exploded_itemsets, products, ["item"])
        .groupBy("items", "baskets")
        .agg(sort_array(collect_list("product")).alias("names"))
        .join(subsets.distinct(), "items", "left")
        .select(
            array_join("names", "\n").alias("products"),
            size("items").alias("set_size"),
            "baskets",
            (col("baskets") / baskets.count).alias("support"),
            isnull("contained").alias("maximal"),
        )
    )
